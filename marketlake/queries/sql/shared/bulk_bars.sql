-- Per symbol and day, the last complete line of the price files.
SELECT * EXCLUDE (file_id, line_no, ragged, texts, lacks, complete)
FROM @price_lines
WHERE complete
QUALIFY row_number() OVER (
    PARTITION BY stock_id, trade_date ORDER BY file_id DESC, line_no DESC
) = 1
