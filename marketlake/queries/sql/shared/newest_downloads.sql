-- Per address, the newest download that is complete.
SELECT file_kind, max(file_id) AS file_id FROM @complete_downloads GROUP BY file_kind, url
