SELECT * EXCLUDE (file_id, line_no, ragged, texts, lacks, complete)
FROM @price_lines
WHERE NOT ragged AND file_id IN (SELECT file_id FROM @newest_downloads WHERE file_kind = 'price')
