-- Each record whose payload is a JSON object, typed.
SELECT record_id, received_at, len(json_keys(element)) AS field_count,
       @day(element ->> 'date') AS trade_date,
       element ->> 'stock_id' AS stock_id,
       @integer(element ->> 'Trading_Volume') AS trading_volume,
       @integer(element ->> 'Trading_money') AS trading_money,
       @double(element ->> 'open') AS open_price,
       @double(element ->> 'max') AS max_price,
       @double(element ->> 'min') AS min_price,
       @double(element ->> 'close') AS close_price,
       @double(element ->> 'spread') AS spread,
       @integer(element ->> 'Trading_turnover') AS trading_turnover
FROM (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS element
    FROM (SELECT DISTINCT * FROM bar_records)
)
WHERE json_type(element) = 'OBJECT'
