-- The nine-field records of the shop's files that have a member id, typed.
WITH records AS (
    SELECT file_id, unnest(regexp_extract_all(file_text || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1)[2:]) AS record
    FROM shop_csv_files
), split AS (
    SELECT file_id,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM records
), parsed AS (
    SELECT file_id, fields,
           [CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN try_cast(f AS BIGINT) END FOR f IN fields] AS integers,
           [CASE WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(f AS DOUBLE)) THEN try_cast(f AS DOUBLE) END FOR f IN fields] AS decimals
    FROM split
    WHERE len(fields) = 9
)
SELECT file_id, integers[1] AS member_id, integers[2] AS store_id,
       nullif(fields[3], '') AS email, nullif(fields[4], '') AS address,
       decimals[5] AS avg_session_length, decimals[6] AS time_on_app, decimals[7] AS time_on_website,
       decimals[8] AS length_of_membership, decimals[9] AS yearly_amount_spent
FROM parsed
WHERE integers[1] IS NOT NULL
