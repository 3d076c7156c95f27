SELECT * EXCLUDE (response_id, position)
FROM (
    SELECT NULL AS response_id, NULL AS position, * EXCLUDE (row_id) FROM @current_bars
    UNION ALL
    SELECT response_id, position, bar.*
    FROM @answers JOIN @fetched_bars USING (response_id)
    ANTI JOIN @field_problems USING (response_id)
)
QUALIFY row_number() OVER (
    PARTITION BY stock_id, trade_date ORDER BY response_id DESC NULLS LAST, position DESC
) = 1
