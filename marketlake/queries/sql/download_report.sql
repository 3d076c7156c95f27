SELECT url, count(*) AS downloads, count(*) - count(c.file_id) AS unusable,
       max(c.file_id) AS file_id, max(c.file_id) IS NOT DISTINCT FROM max(d.file_id) AS is_current
FROM csv_downloads d LEFT JOIN (SELECT file_id FROM @complete_downloads) c ON c.file_id = d.file_id
GROUP BY url
