WITH numbered AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no FROM trading_days
), spans AS (
    SELECT stock_id, min(trade_date) AS first_day, max(trade_date) AS last_day
    FROM @current_bars
    GROUP BY ALL
), missing AS (
    SELECT stock_id, trade_date,
           day_no - row_number() OVER (PARTITION BY stock_id ORDER BY day_no) AS run
    FROM (FROM spans JOIN numbered ON trade_date BETWEEN first_day AND last_day)
    ANTI JOIN bar_history USING (stock_id, trade_date)
)
SELECT stock_id, min(trade_date) AS start_date, max(trade_date) AS end_date,
       count(*)::INTEGER AS missing_days, coalesce(w.market, 'default') AS market
FROM missing LEFT JOIN @watched_symbols w USING (stock_id)
GROUP BY stock_id, run, w.market
