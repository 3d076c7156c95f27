WITH found AS (
    SELECT stock_id, 'unwatched' AS problem
    FROM @stored_symbols ANTI JOIN watchlist USING (stock_id)
    UNION SELECT stock_id, 'never_stored' FROM watchlist ANTI JOIN bar_history USING (stock_id)
    UNION SELECT stock_id, 'entered_again' FROM watchlist GROUP BY ALL HAVING count(*) > 1
    UNION SELECT stock_id, 'conflicting_markets'
          FROM watchlist GROUP BY ALL HAVING count(DISTINCT market) > 1
    UNION SELECT stock_id, if(market IS NULL, 'no_market', 'unknown_market')
          FROM watchlist
          QUALIFY entry_id = max(entry_id) OVER (PARTITION BY stock_id)
              AND coalesce(market NOT IN ('twse', 'tpex'), true)
)
SELECT stock_id, problem,
       (SELECT count(*) FROM watchlist w WHERE w.stock_id = found.stock_id) AS entries,
       coalesce(stored_rows, 0) AS stored_rows
FROM found LEFT JOIN @stored_symbols USING (stock_id)
