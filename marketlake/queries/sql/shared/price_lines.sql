-- The data lines of the price files, typed.
WITH csv_lines AS (FROM price_csv_lines), named AS (
    SELECT *, [
        nullif(fields[list_position(header, name)], '')
        FOR name IN ['Date', 'StockID', 'TradeVolume', 'TradeValue', 'Open', 'Max', 'Min',
                     'Close', 'Change', 'Transaction']
    ] AS texts
    FROM @data_lines
), dated AS (
    SELECT *, replace(regexp_extract(
        texts[1], '^(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$', 1
    ), '/', '-') AS day_text
    FROM named
), typed AS (
    SELECT file_id, line_no, ragged, texts,
           @day(day_text) AS trade_date, texts[2] AS stock_id,
           @integer(texts[3]) AS trading_volume, @integer(texts[4]) AS trading_money,
           @double(texts[5]) AS open_price, @double(texts[6]) AS max_price,
           @double(texts[7]) AS min_price, @double(texts[8]) AS close_price,
           @double(texts[9]) AS spread, @integer(texts[10]) AS trading_turnover
    FROM dated
)
SELECT *,
       [trade_date IS NULL, stock_id IS NULL, trading_volume IS NULL, trading_money IS NULL,
        open_price IS NULL, max_price IS NULL, min_price IS NULL, close_price IS NULL,
        spread IS NULL, trading_turnover IS NULL] AS lacks,
       NOT ragged AND NOT list_bool_or(lacks) AS complete
FROM typed
