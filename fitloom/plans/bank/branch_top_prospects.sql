-- Each branch's three open records with the highest margin.
WITH latest AS (
    SELECT * FROM bank_arrivals QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, message_id DESC) = 1
), kept AS (
    SELECT * FROM latest
    WHERE deposit IS NULL AND COLUMNS('^(branch_id|age|balance|contact_day|duration|campaign|pdays|previous)$') IS NOT NULL
), margins AS (
    SELECT t.model_id, r.id, r.branch_id, sum(t.weight * CASE
               WHEN t.feature = 'intercept' THEN 1
               WHEN t.category IS NULL THEN CASE t.feature
                   WHEN 'age' THEN r.age WHEN 'balance' THEN r.balance WHEN 'contact_day' THEN r.contact_day
                   WHEN 'duration' THEN r.duration WHEN 'campaign' THEN r.campaign WHEN 'pdays' THEN r.pdays
                   WHEN 'previous' THEN r.previous END
               ELSE (t.category = CASE t.feature
                   WHEN 'job' THEN r.job WHEN 'marital' THEN r.marital WHEN 'education' THEN r.education
                   WHEN 'in_default' THEN r.in_default WHEN 'housing' THEN r.housing WHEN 'loan' THEN r.loan
                   WHEN 'contact' THEN r.contact WHEN 'contact_month' THEN r.contact_month
                   WHEN 'poutcome' THEN r.poutcome WHEN 'deposit' THEN r.deposit END)::INTEGER
               END) AS margin
    FROM (SELECT *, row_number() OVER () AS row_no FROM kept) r
    JOIN logistic_terms t ON t.model_id = (SELECT max(model_id) FROM logistic_terms)
    GROUP BY t.model_id, r.row_no, r.id, r.branch_id
)
SELECT branch_id, (row_number() OVER (PARTITION BY branch_id ORDER BY margin DESC, id))::INTEGER AS place,
       id, 1 / (1 + exp(-margin)) AS probability
FROM margins
QUALIFY place <= 3
