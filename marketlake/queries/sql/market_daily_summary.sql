SELECT coalesce(market, 'default') AS market, trade_date, count(*) AS symbols,
       count(*) FILTER (spread > 0) AS rising, count(*) FILTER (spread < 0) AS falling,
       count(*) FILTER (spread = 0) AS flat, sum(trading_volume)::BIGINT AS trading_volume,
       sum(trading_money)::BIGINT AS trading_money,
       sum(trading_turnover)::BIGINT AS trading_turnover
FROM @current_bars LEFT JOIN @watched_symbols USING (stock_id)
GROUP BY ALL
