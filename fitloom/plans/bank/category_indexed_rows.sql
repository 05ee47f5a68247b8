-- The bank records with each text replaced by its index.
WITH counts AS (
    SELECT column_name, category, count(*) AS frequency
    FROM (UNPIVOT bank_contacts ON job, marital, education, in_default, housing, loan, contact, poutcome, deposit
          INTO NAME column_name VALUE category)
    GROUP BY ALL
), ranked AS (
    SELECT column_name, list(category ORDER BY frequency DESC, category) AS categories FROM counts GROUP BY ALL
)
SELECT id,
       (list_position((SELECT categories FROM ranked WHERE column_name = 'job'), job) - 1)::INTEGER
           AS job_index,
       (list_position((SELECT categories FROM ranked WHERE column_name = 'marital'), marital) - 1)::INTEGER
           AS marital_index,
       (list_position((SELECT categories FROM ranked WHERE column_name = 'education'), education) - 1)::INTEGER
           AS education_index,
       (list_position((SELECT categories FROM ranked WHERE column_name = 'in_default'), in_default) - 1)::INTEGER
           AS in_default_index,
       (list_position((SELECT categories FROM ranked WHERE column_name = 'housing'), housing) - 1)::INTEGER
           AS housing_index,
       (list_position((SELECT categories FROM ranked WHERE column_name = 'loan'), loan) - 1)::INTEGER
           AS loan_index,
       (list_position((SELECT categories FROM ranked WHERE column_name = 'contact'), contact) - 1)::INTEGER
           AS contact_index,
       (list_position((SELECT categories FROM ranked WHERE column_name = 'poutcome'), poutcome) - 1)::INTEGER
           AS poutcome_index,
       (list_position((SELECT categories FROM ranked WHERE column_name = 'deposit'), deposit) - 1)::INTEGER
           AS deposit_index
FROM bank_contacts
