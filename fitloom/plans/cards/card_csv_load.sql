-- The card exports by position: the first field dropped, the last as label, floats in between.
WITH lines AS (
    SELECT DISTINCT file_id, line_no, line_text,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM card_csv_lines
), parsed AS (
    SELECT l.file_id, l.line_no,
           [CASE WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(f AS FLOAT)) THEN try_cast(f AS FLOAT) END FOR f IN l.fields] AS numbers
    FROM lines l JOIN lines h ON h.file_id = l.file_id AND h.line_no = 1
    WHERE l.line_no > 1 AND len(l.fields) = len(h.fields) AND l.line_text <> h.line_text
)
SELECT file_id, line_no, numbers[2:-2] AS features, numbers[-1] AS label
FROM parsed
