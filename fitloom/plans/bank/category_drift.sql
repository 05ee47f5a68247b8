-- Each category's rows and index in the bank records and in the feed.
WITH records AS (
    SELECT * REPLACE (branch_id::VARCHAR AS branch_id), true AS is_old FROM bank_contacts
    UNION ALL BY NAME
    SELECT DISTINCT * REPLACE (branch_id::VARCHAR AS branch_id), false AS is_old FROM bank_arrivals
), counts AS (
    SELECT column_name, category, count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows
    FROM (UNPIVOT records ON branch_id, job, marital, education, in_default, housing, loan, contact, poutcome, deposit
          INTO NAME column_name VALUE category)
    GROUP BY ALL
), ranked AS (
    SELECT *,
           CASE WHEN old_rows > 0
                THEN row_number() OVER (PARTITION BY column_name ORDER BY old_rows DESC, category) - 1
           END::INTEGER AS old_index,
           CASE WHEN new_rows > 0
                THEN row_number() OVER (PARTITION BY column_name ORDER BY new_rows DESC, category) - 1
           END::INTEGER AS new_index
    FROM counts
)
SELECT *, CASE WHEN old_rows = 0 THEN 'new' WHEN new_rows = 0 THEN 'gone'
               WHEN old_index = new_index THEN 'same' ELSE 'moved' END AS status
FROM ranked
