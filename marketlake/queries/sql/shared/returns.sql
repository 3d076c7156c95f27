-- The current bars that have a return.
SELECT *, spread / (close_price - spread) AS r
FROM @current_bars
WHERE close_price > 0 AND close_price - spread > 0
