WITH records AS (
    SELECT dataset, element ->> 'stock_id' AS stock_id, element
    FROM @answers JOIN @fetched_bars USING (response_id)
    WHERE json_type(element) = 'OBJECT'
), cells AS (
    SELECT dataset, stock_id, entry.key AS column_name, entry.value ->> '$' AS text,
           json_type(entry.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
           @integer(text) AS as_integer, @double(text) AS as_double
    FROM (SELECT *, unnest(map_entries(element::MAP(VARCHAR, JSON))) AS entry FROM records)
), types AS (
    SELECT dataset, column_name,
           CASE WHEN column_name = 'stock_id' OR 2 * count(*) FILTER (is_number) <= count(text)
                THEN 'string'
                WHEN bool_and(as_integer IS NOT NULL) FILTER (is_number) THEN 'bigint'
                ELSE 'double' END AS data_type
    FROM cells
    GROUP BY dataset, column_name
), figures AS (
    SELECT dataset, stock_id, column_name, count(value) AS filled, count(DISTINCT value) AS kinds,
           sum(abs(as_double)) FILTER (data_type <> 'string' AND value IS NOT NULL) AS abs_total
    FROM (
        SELECT *, CASE data_type WHEN 'bigint' THEN as_integer::VARCHAR
                                 WHEN 'double' THEN (as_double + 0)::VARCHAR ELSE text END AS value
        FROM cells JOIN types USING (dataset, column_name)
    )
    GROUP BY ALL
)
SELECT s.dataset, s.stock_id, t.column_name, data_type, coalesce(filled, 0) AS filled_rows,
       stored - filled_rows AS null_rows, coalesce(kinds, 0) AS distinct_values, abs_total
FROM (SELECT dataset, stock_id, count(*) AS stored FROM records GROUP BY ALL) s
JOIN types t USING (dataset)
LEFT JOIN figures f
  ON f.dataset = s.dataset AND f.column_name = t.column_name
 AND f.stock_id IS NOT DISTINCT FROM s.stock_id
