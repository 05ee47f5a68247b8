-- The bank records, counted by which of the required columns are null.
WITH patterns AS (
    SELECT in_default, concat_ws(',',
        CASE WHEN in_default IS NULL THEN 'in_default' END,
        CASE WHEN age IS NULL THEN 'age' END,
        CASE WHEN duration IS NULL THEN 'duration' END,
        CASE WHEN pdays IS NULL THEN 'pdays' END,
        CASE WHEN previous IS NULL THEN 'previous' END,
        CASE WHEN campaign IS NULL THEN 'campaign' END,
        CASE WHEN balance IS NULL THEN 'balance' END,
        CASE WHEN contact_day IS NULL THEN 'contact_day' END) AS pattern
    FROM bank_contacts
)
SELECT coalesce(nullif(pattern, ''), 'none') AS null_columns, count(*) AS row_count,
       count(*) FILTER (in_default = 'yes') AS yes_rows, count(*) / (SELECT count(*) FROM bank_contacts) AS row_share
FROM patterns
GROUP BY pattern
