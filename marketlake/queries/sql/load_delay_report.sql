SELECT trade_date, count(*) AS bars, count(*) FILTER (delay <= 1) AS by_next_day,
       avg(delay) AS mean_delay_days, max(delay)::INTEGER AS longest_delay_days
FROM (
    SELECT stock_id, trade_date, min(loaded_at::DATE - trade_date) AS delay
    FROM bar_history
    WHERE stock_id IS NOT NULL AND trade_date IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
