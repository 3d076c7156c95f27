SELECT data_id, (row_number() OVER (PARTITION BY response_id ORDER BY position))::INTEGER AS row_no,
       bar.*
FROM @answers JOIN @fetched_bars USING (response_id)
WHERE data_id <> '' AND bar.trade_date BETWEEN '2025-01-01' AND '2025-08-18'
QUALIFY response_id = max(response_id) OVER (PARTITION BY data_id)
