SELECT stock_id, trade_date, side, previous_date, expected, reported
FROM (
    SELECT *, unnest(['margin', 'short']) AS side,
           unnest([expected_margin, expected_short]) AS expected,
           unnest([margin_balance, short_balance]) AS reported
    FROM (
        SELECT *, lag(trade_date) OVER in_order AS previous_date,
               lag(margin_balance) OVER in_order + margin_buy - margin_sell - margin_repaid
               AS expected_margin,
               lag(short_balance) OVER in_order + short_sell - short_cover AS expected_short
        FROM @margin_rows
        WINDOW in_order AS (PARTITION BY stock_id ORDER BY trade_date)
    )
)
WHERE expected <> reported
