-- Every bar of every successful response, as JSON and typed.
SELECT response_id, (place - 1)::INTEGER AS position, total_bars, element,
       {'trade_date': @day(element ->> 'date'),
        'stock_id': element ->> 'stock_id',
        'trading_volume': @integer(element ->> 'Trading_Volume'),
        'trading_money': @integer(element ->> 'Trading_money'),
        'open_price': @double(element ->> 'open'),
        'max_price': @double(element ->> 'max'),
        'min_price': @double(element ->> 'min'),
        'close_price': @double(element ->> 'close'),
        'spread': @double(element ->> 'spread'),
        'trading_turnover': @integer(element ->> 'Trading_turnover')} AS bar
FROM (
    SELECT response_id, len(elements)::INTEGER AS total_bars,
           unnest(elements) AS element, generate_subscripts(elements, 1) AS place
    FROM @responses
)
