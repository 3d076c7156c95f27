SELECT * EXCLUDE (file_id, line_no, ragged, texts, lacks, complete)
FROM @price_lines
QUALIFY bool_and(complete) OVER (PARTITION BY file_id)
