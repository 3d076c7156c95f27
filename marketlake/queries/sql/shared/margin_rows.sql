-- Per symbol and day, the last usable line of the margin files.
WITH csv_lines AS (FROM margin_csv_lines), named AS (
    SELECT *, [
        nullif(fields[list_position(header, name)], '')
        FOR name IN ['stock_id', 'date', 'margin_buy', 'margin_sell', 'margin_repaid',
                     'margin_balance', 'short_sell', 'short_cover', 'short_balance']
    ] AS texts
    FROM @data_lines
    WHERE NOT ragged
)
SELECT texts[1] AS stock_id, @day(texts[2]) AS trade_date,
       @integer(texts[3]) AS margin_buy, @integer(texts[4]) AS margin_sell,
       @integer(texts[5]) AS margin_repaid, @integer(texts[6]) AS margin_balance,
       @integer(texts[7]) AS short_sell, @integer(texts[8]) AS short_cover,
       @integer(texts[9]) AS short_balance
FROM named
WHERE stock_id IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY stock_id, trade_date ORDER BY file_id DESC, line_no DESC
) = 1
