-- The data lines of a table called csv_lines, split into fields and paired with their header.
WITH unmarked AS (
    SELECT file_id, line_no,
           CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '')
                ELSE line_text END || ',' AS line
    FROM csv_lines
), split AS (
    SELECT *,
           CASE WHEN regexp_full_match(line, '(("([^"]|"")*"|[^",][^,]*|),)+') THEN [
               CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^,]*),', 1)
           ] END AS fields
    FROM unmarked
)
SELECT d.file_id, d.line_no, d.fields, h.fields AS header,
       NOT coalesce(len(d.fields) = len(h.fields), false) AS ragged
FROM split d LEFT JOIN (SELECT * FROM split WHERE line_no = 1) h USING (file_id)
WHERE d.line_no <> 1 AND d.line <> ',' AND NOT coalesce(d.fields = h.fields, false)
