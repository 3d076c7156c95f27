-- The downloads that succeeded and have as many bytes as were announced.
SELECT file_kind, url, file_id
FROM csv_downloads
JOIN (
    SELECT file_kind, file_id, sum(strlen(line_text) + 1) AS received
    FROM (
        SELECT 'price' AS file_kind, * FROM price_csv_lines
        UNION ALL SELECT 'margin', * FROM margin_csv_lines
    )
    GROUP BY ALL
) USING (file_kind, file_id)
WHERE http_status = 200 AND coalesce(content_length = received, true)
