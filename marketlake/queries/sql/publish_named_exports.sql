WITH written AS (
    SELECT data_id, bar
    FROM @answers JOIN @fetched_bars USING (response_id)
    WHERE data_id <> ''
    QUALIFY rank() OVER (
        PARTITION BY data_id ORDER BY sent_at >= TIMESTAMP '2025-08-01' DESC, response_id DESC
    ) = 1
)
SELECT 'TaiwanStockPrice_' || array_to_string([
           if(regexp_matches(c, '[\x00-\x1F\x7F%/\\:*?"<>|]'), '%' || hex(c), c)
           FOR c IN regexp_extract_all(data_id, '(?s).')
       ], '') || '.csv' AS file_name,
       count(*) AS cnt, min(bar.trade_date) AS first_date, max(bar.trade_date) AS last_date,
       sum(bar.trading_money)::BIGINT AS total_money
FROM written
GROUP BY data_id
HAVING strlen(file_name) <= 240
