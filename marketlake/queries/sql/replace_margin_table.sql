WITH loaded AS (
    FROM margin_csv_lines
    WHERE file_id IN (SELECT file_id FROM @newest_downloads WHERE file_kind = 'margin')
), csv_lines AS (
    -- A ragged line per file makes the header of a file without data lines show too.
    FROM loaded UNION ALL SELECT DISTINCT file_id, 0, '"' FROM loaded
), lines AS (
    FROM @data_lines
), cells AS (
    SELECT *, @integer(text) AS as_integer, @double(text) AS as_double, @day(text) AS as_day
    FROM (SELECT unnest(header) AS column_name, unnest(fields) AS text FROM lines WHERE NOT ragged)
    WHERE text <> ''
)
SELECT column_name,
       CASE WHEN column_name = 'stock_id' OR count(text) = 0 THEN 'string'
            WHEN count(as_integer) = count(text) THEN 'bigint'
            WHEN count(as_double) = count(text) THEN 'double'
            WHEN count(as_day) = count(text) THEN 'date'
            ELSE 'string' END AS data_type,
       count(text) AS filled_rows,
       (SELECT count(*) FROM lines WHERE NOT ragged) - count(text) AS null_rows,
       CASE data_type WHEN 'bigint' THEN count(DISTINCT as_integer)
                      WHEN 'double' THEN count(DISTINCT as_double)
                      ELSE count(DISTINCT text) END AS distinct_values,
       CASE WHEN data_type IN ('bigint', 'double') THEN sum(as_double) END AS total
FROM (SELECT DISTINCT unnest(header) AS column_name FROM lines)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
