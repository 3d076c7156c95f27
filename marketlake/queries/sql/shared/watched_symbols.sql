-- Each watched symbol with the market of its newest entry.
SELECT stock_id, coalesce(market, 'default') AS market
FROM watchlist
QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY entry_id DESC) = 1
