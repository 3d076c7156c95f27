SELECT stock_id, trade_date, close_price,
       CASE WHEN close_price - spread > 0 THEN spread / (close_price - spread) END AS daily_return,
       CASE WHEN len(closes) >= 5 THEN list_avg(closes[-5:]) END AS mean_5,
       CASE WHEN len(closes) >= 20 THEN list_avg(closes[-20:]) END AS mean_20,
       CASE WHEN len(closes) = 60 THEN list_avg(closes) END AS mean_60,
       CASE WHEN len(closes) = 60 THEN list_max(closes) END AS high_60
FROM (
    SELECT *, list(close_price) OVER (PARTITION BY stock_id ORDER BY trade_date ROWS 59 PRECEDING)
              AS closes
    FROM @current_bars
    WHERE close_price > 0
)
