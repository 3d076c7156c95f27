SELECT trade_date, count(*) AS symbols, count(*) FILTER (records > 1) AS revised_symbols,
       sum(trading_volume)::BIGINT AS trading_volume, sum(trading_money)::BIGINT AS trading_money
FROM (
    SELECT *, count(*) OVER same_key AS records
    FROM @pushed_bars
    WHERE stock_id IS NOT NULL AND trade_date IS NOT NULL
    WINDOW same_key AS (PARTITION BY stock_id, trade_date)
    QUALIFY record_id = max(record_id) OVER same_key
)
GROUP BY ALL
