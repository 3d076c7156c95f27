WITH RECURSIVE moves AS (
    SELECT stock_id, trade_date, close_price, row_number() OVER in_order AS n,
           greatest(close_price - lag(close_price) OVER in_order, 0) AS gain,
           greatest(lag(close_price) OVER in_order - close_price, 0) AS loss
    FROM @current_bars
    WHERE close_price > 0
    WINDOW in_order AS (PARTITION BY stock_id ORDER BY trade_date)
), smoothed AS (
    SELECT stock_id, trade_date, n, close_price AS ema_12, close_price AS ema_26,
           0::DOUBLE AS g, 0::DOUBLE AS l
    FROM moves
    WHERE n = 1
    UNION ALL
    SELECT m.stock_id, m.trade_date, m.n,
           ema_12 + 2 / 13 * (close_price - ema_12), ema_26 + 2 / 27 * (close_price - ema_26),
           if(m.n <= 15, g + gain / 14, (13 * g + gain) / 14),
           if(m.n <= 15, l + loss / 14, (13 * l + loss) / 14)
    FROM smoothed s JOIN moves m ON m.stock_id = s.stock_id AND m.n = s.n + 1
)
SELECT stock_id, trade_date, ema_12, ema_26,
       CASE WHEN n >= 15 AND g + l > 0 THEN 100 * g / (g + l) END AS rsi_14
FROM smoothed
