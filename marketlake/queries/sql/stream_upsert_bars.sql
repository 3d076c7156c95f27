SELECT bar.*, response_id
FROM @fetched_bars ANTI JOIN @field_problems USING (response_id)
QUALIFY row_number() OVER (
    PARTITION BY bar.stock_id, bar.trade_date ORDER BY response_id DESC, position DESC
) = 1
