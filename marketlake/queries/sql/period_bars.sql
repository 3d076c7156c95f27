SELECT stock_id, period, date_trunc(period, trade_date)::DATE AS period_start,
       count(*)::INTEGER AS days, first(open_price ORDER BY trade_date) AS open_price,
       max(max_price) AS max_price, min(min_price) AS min_price,
       last(close_price ORDER BY trade_date) AS close_price,
       sum(trading_volume)::BIGINT AS trading_volume, sum(trading_money)::BIGINT AS trading_money,
       sum(trading_turnover)::BIGINT AS trading_turnover
FROM (SELECT *, unnest(['week', 'month']) AS period FROM @current_bars)
WHERE open_price > 0 AND max_price > 0 AND min_price > 0 AND close_price > 0
GROUP BY ALL
