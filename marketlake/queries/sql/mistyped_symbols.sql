WITH symbols AS (
    SELECT *, trim(array_to_string([
        CASE WHEN regexp_matches(letter, '[０-９Ａ-Ｚａ-ｚ]')
             THEN upper(chr(unicode(letter) - unicode('０') + unicode('0')))
             WHEN regexp_matches(letter, '[a-z]') THEN upper(letter) ELSE letter END
        FOR letter IN string_split(replace(stock_id, chr(12288), ' '), '')
    ], '')) AS intended
    FROM @stored_symbols
)
SELECT s.stock_id, s.intended, s.stored_rows, t.stored_rows AS intended_rows
FROM symbols s JOIN symbols t ON t.stock_id = s.intended AND t.stock_id <> s.stock_id
