SELECT * EXCLUDE (file_id, line_no, ragged, texts, lacks, complete)
FROM @price_lines
WHERE NOT ragged
