-- Every field of a fetched bar that breaks the declared schema.
SELECT response_id, position, field_name,
       CASE WHEN converted[field_name] IS NULL THEN 'unknown'
            WHEN raw_value IS NULL AND field_name IN ('date', 'stock_id') THEN 'missing'
            WHEN field_name = 'stock_id' AND length(raw_value) > 50 THEN 'too_long'
            WHEN raw_value IS NOT NULL AND NOT converted[field_name] THEN 'bad_value'
       END AS problem,
       raw_value
FROM (
    SELECT *, element ->> ('/' || field_name) AS raw_value
    FROM (
        SELECT *, unnest(list_distinct(list_concat(map_keys(converted), json_keys(element))))
                  AS field_name
        FROM (
            SELECT *, MAP {'date': bar.trade_date IS NOT NULL,
                           'stock_id': bar.stock_id IS NOT NULL,
                           'Trading_Volume': bar.trading_volume IS NOT NULL,
                           'Trading_money': bar.trading_money IS NOT NULL,
                           'open': bar.open_price IS NOT NULL,
                           'max': bar.max_price IS NOT NULL,
                           'min': bar.min_price IS NOT NULL,
                           'close': bar.close_price IS NOT NULL,
                           'spread': bar.spread IS NOT NULL,
                           'Trading_turnover': bar.trading_turnover IS NOT NULL} AS converted
            FROM @fetched_bars
        )
    )
)
WHERE problem IS NOT NULL
