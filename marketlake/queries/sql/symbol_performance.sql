WITH levels AS (
    SELECT *, product(1 + r) OVER (PARTITION BY stock_id ORDER BY trade_date) AS level
    FROM @returns
), peaks AS (
    SELECT *, greatest(1, max(level) OVER (PARTITION BY stock_id ORDER BY trade_date)) AS peak
    FROM levels
)
SELECT stock_id, count(*)::INTEGER AS days, min(trade_date) AS first_date,
       max(trade_date) AS last_date, product(1 + r) AS growth, min(level / peak) AS worst_ratio,
       stddev_samp(r) AS volatility
FROM peaks
GROUP BY ALL
