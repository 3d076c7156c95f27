WITH loaded AS (
    SELECT * EXCLUDE (file_id, line_no, ragged, texts, lacks, complete)
    FROM @price_lines
    WHERE file_id IN (SELECT file_id FROM @newest_downloads WHERE file_kind = 'price')
    QUALIFY bool_and(complete) OVER (PARTITION BY file_id)
)
FROM loaded
UNION ALL
SELECT * EXCLUDE (row_id) FROM @complete_rows WHERE NOT EXISTS (FROM loaded)
