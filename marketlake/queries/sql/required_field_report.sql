WITH file_columns AS (
    SELECT file_id, unnest(range(1, 11)) AS place,
           unnest(['Date', 'StockID', 'TradeVolume', 'TradeValue', 'Open', 'Max', 'Min', 'Close',
                   'Change', 'Transaction']) AS column_name
    FROM (SELECT DISTINCT file_id FROM price_csv_lines)
)
SELECT file_id, column_name,
       count(*) FILTER (ragged) AS ragged_lines,
       count(*) FILTER (NOT ragged) AS checked_lines,
       count(*) FILTER (NOT ragged AND texts[place] IS NULL) AS empty_values,
       count(*) FILTER (NOT ragged AND texts[place] IS NOT NULL AND lacks[place]) AS bad_values,
       coalesce(bool_and(complete), true) AS loadable
FROM file_columns LEFT JOIN @price_lines USING (file_id)
GROUP BY ALL
