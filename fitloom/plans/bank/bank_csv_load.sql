-- The accepted lines of the bank exports, typed and matched to columns by their file's header.
WITH lines AS (
    SELECT DISTINCT file_id, line_no, line_text,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM bank_csv_lines
), named AS (
    SELECT l.file_id, l.line_no, l.line_text, len(l.fields) = len(h.fields) AS right_width,
           map([lower(name) FOR name IN h.fields], list_resize([nullif(f, '') FOR f IN l.fields], len(h.fields))) AS field
    FROM lines l JOIN lines h ON h.file_id = l.file_id AND h.line_no = 1 AND l.line_no >= 1
), judged AS (
    SELECT *, CASE
        WHEN line_no = 1 THEN 'header'
        WHEN line_text = '' THEN 'empty'
        WHEN NOT right_width THEN 'wrong_width'
        WHEN try_cast(field['id'] AS BIGINT) IS NULL OR NOT regexp_full_match(field['id'], '[+-]?[0-9]+') THEN 'bad_id'
        WHEN list_bool_or([
            field[name] IS NOT NULL
            AND (try_cast(field[name] AS INTEGER) IS NULL OR NOT regexp_full_match(field[name], '[+-]?[0-9]+'))
            FOR name IN ['age', 'balance', 'day', 'duration', 'campaign', 'pdays', 'previous']]) THEN 'bad_number'
        ELSE 'accepted' END AS outcome
    FROM named
)
SELECT file_id, line_no,
       field['id']::BIGINT AS id,
       field['age']::INTEGER AS age,
       field['job'] AS job,
       field['marital'] AS marital,
       field['education'] AS education,
       field['default'] AS in_default,
       field['balance']::INTEGER AS balance,
       field['housing'] AS housing,
       field['loan'] AS loan,
       field['contact'] AS contact,
       field['day']::INTEGER AS contact_day,
       field['month'] AS contact_month,
       field['duration']::INTEGER AS duration,
       field['campaign']::INTEGER AS campaign,
       field['pdays']::INTEGER AS pdays,
       field['previous']::INTEGER AS previous,
       field['poutcome'] AS poutcome,
       field['deposit'] AS deposit
FROM judged
WHERE outcome = 'accepted'
