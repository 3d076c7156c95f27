SELECT * EXCLUDE (received_at, field_count) FROM @pushed_bars
