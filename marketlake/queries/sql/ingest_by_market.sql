SELECT market, bar.stock_id AS stock_id, count(*) AS cnt
FROM @answers JOIN @fetched_bars USING (response_id)
WHERE market IN ('twse', 'tpex')
GROUP BY ALL
