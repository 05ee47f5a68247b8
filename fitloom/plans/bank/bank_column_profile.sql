-- Each bank column's place, type, role in the deposit model and null count.
WITH nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM bank_contacts) ON COLUMNS(*) INTO NAME column_name VALUE null_count
), described AS (
    SELECT name AS column_name, (cid + 1)::INTEGER AS column_no,
           CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(type) END AS data_type
    FROM pragma_table_info('bank_contacts')
)
SELECT column_name, column_no, data_type,
       CASE WHEN column_name IN ('id', 'branch_id', 'contact', 'contact_day', 'contact_month', 'in_default') THEN 'dropped'
            WHEN column_name = 'deposit' THEN 'label'
            WHEN data_type = 'string' THEN 'categorical'
            ELSE 'numeric' END AS role,
       (SELECT count(*) FROM bank_contacts) AS row_count, null_count
FROM described JOIN nulls USING (column_name)
