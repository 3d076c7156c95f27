SELECT stock_id AS data_id, market, 'TaiwanStockPrice' AS dataset,
       DATE '2024-01-01' AS start_date, DATE '2025-06-17' AS end_date,
       'https://quotes.example/data?dataset=TaiwanStockPrice&data_id='
       || replace(url_encode(stock_id), '%20', '+')
       || '&start_date=2024-01-01&end_date=2025-06-17' AS url
FROM @watched_symbols
