-- The column and category behind each slot of the bank feature vector.
WITH kept AS (
    SELECT * FROM bank_contacts WHERE COLUMNS(* EXCLUDE (branch_id, contact_month)) IS NOT NULL
), slots AS (
    SELECT column_name, category, count(*) AS nonzero_rows
    FROM (UNPIVOT kept ON job, marital, education, in_default, housing, loan, contact, poutcome, deposit
          INTO NAME column_name VALUE category)
    GROUP BY column_name, category
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*), category DESC) > 1
    UNION ALL
    SELECT column_name, NULL, nonzero_rows
    FROM (UNPIVOT (SELECT count(nullif(COLUMNS('^(age|balance|contact_day|duration|campaign|pdays|previous)$'), 0)) FROM kept)
          ON COLUMNS(*) INTO NAME column_name VALUE nonzero_rows)
), placed AS (
    SELECT *, list_position(['job', 'marital', 'education', 'in_default', 'housing', 'loan', 'contact', 'poutcome', 'deposit',
                             'age', 'balance', 'contact_day', 'duration', 'campaign', 'pdays', 'previous'], column_name) AS place
    FROM slots
)
SELECT (row_number() OVER (ORDER BY place, nonzero_rows DESC, category) - 1)::INTEGER AS slot,
       column_name, category, nonzero_rows
FROM placed
