SELECT * EXCLUDE (file_id, line_no, ragged, texts, lacks, complete)
FROM @price_lines
QUALIFY bool_and(complete) OVER (PARTITION BY file_id)
UNION ALL
SELECT * EXCLUDE (record_id, received_at, field_count)
FROM (FROM @pushed_bars WHERE COLUMNS(*) IS NOT NULL)
WHERE field_count = 10
