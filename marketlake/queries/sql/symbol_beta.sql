SELECT stock_id, count(*)::INTEGER AS days,
       CASE WHEN min(m) = max(m) THEN NULL WHEN min(r) = max(r) THEN 0 ELSE regr_slope(r, m) END
       AS beta,
       CASE WHEN min(m) < max(m) AND min(r) < max(r) THEN corr(r, m) END AS correlation
FROM (SELECT *, avg(r) OVER (PARTITION BY trade_date) AS m FROM @returns)
GROUP BY stock_id
HAVING count(*) >= 30
