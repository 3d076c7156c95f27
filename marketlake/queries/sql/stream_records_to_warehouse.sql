SELECT * EXCLUDE (received_at, field_count)
FROM (FROM @pushed_bars WHERE COLUMNS(*) IS NOT NULL)
WHERE field_count = 10
