WITH marked AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY stock_id, trade_date ORDER BY loaded_at, row_id
    ) AS changed
    FROM (
        SELECT *, struct_pack(trading_volume, trading_money, open_price, max_price, min_price,
                              close_price, spread, trading_turnover) AS content
        FROM bar_history
        WHERE stock_id IS NOT NULL AND trade_date IS NOT NULL
    )
), numbered AS (
    SELECT *, (count(*) FILTER (changed) OVER (
        PARTITION BY stock_id, trade_date ORDER BY loaded_at, row_id
    ))::INTEGER AS version_no
    FROM marked
)
SELECT trade_date, stock_id, content.*, version_no, valid_from,
       lead(valid_from) OVER (PARTITION BY stock_id, trade_date ORDER BY version_no) AS valid_to,
       writes
FROM (
    SELECT trade_date, stock_id, content, version_no, min(loaded_at) AS valid_from,
           count(*) AS writes
    FROM numbered
    GROUP BY ALL
)
