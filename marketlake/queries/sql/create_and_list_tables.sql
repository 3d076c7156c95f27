SELECT table_name, column_name, replace(lower(column_type), 'varchar', 'string') AS data_type,
       table_name = 'bars_warehouse'
       OR (table_name = 'bars_keyed' AND column_name IN ('stock_id', 'trade_date')) AS is_required,
       table_name = 'bars_warehouse' AND column_name = 'trade_date' AS is_partition,
       if(table_name = 'bars_heap', (SELECT count(*) FROM bar_history), 0) AS row_count
FROM (
    SELECT *, unnest(['bars_heap', 'bars_keyed', 'bars_warehouse']) AS table_name
    FROM (DESCRIBE SELECT * EXCLUDE (row_id, loaded_at) FROM bar_history)
)
