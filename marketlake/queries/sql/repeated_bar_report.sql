SELECT stock_id, sum(writes)::BIGINT AS stored_rows, count(*) AS days,
       sum(variants)::BIGINT AS versions, sum(writes - variants)::BIGINT AS exact_repeats,
       count(*) FILTER (variants > 1) AS conflicting_days, max(writes) AS most_writes
FROM (
    SELECT stock_id, trade_date, count(*) AS writes,
           count(DISTINCT (trading_volume, trading_money, open_price, max_price, min_price,
                           close_price, spread, trading_turnover)) AS variants
    FROM bar_history
    WHERE stock_id IS NOT NULL AND trade_date IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
