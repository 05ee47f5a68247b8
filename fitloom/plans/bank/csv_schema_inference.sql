-- The narrowest type that fits all values of each column of each bank export.
WITH lines AS (
    SELECT DISTINCT file_id, line_no, line_text,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM bank_csv_lines
), header_fields AS (
    SELECT file_id, line_text, len(fields) AS width, unnest(fields) AS column_name,
           generate_subscripts(fields, 1) AS column_no
    FROM lines
    WHERE line_no = 1
), cells AS (
    SELECT h.file_id, h.column_no, h.column_name, l.fields[h.column_no] AS cell,
           regexp_full_match(cell, '[+-]?[0-9]+') AS is_integer
    FROM header_fields h LEFT JOIN lines l
      ON l.file_id = h.file_id AND l.line_no > 1 AND len(l.fields) = h.width AND l.line_text <> h.line_text
)
SELECT file_id, column_no::INTEGER AS column_no, column_name,
       CASE WHEN bool_and(is_integer AND try_cast(cell AS INTEGER) IS NOT NULL) FILTER (cell <> '') THEN 'int'
            WHEN bool_and(is_integer AND try_cast(cell AS BIGINT) IS NOT NULL) FILTER (cell <> '') THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
                 FILTER (cell <> '') THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (cell = '') AS null_count
FROM cells
GROUP BY file_id, column_no, column_name
