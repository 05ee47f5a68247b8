-- The newest deposit model's accuracy and ROC area in each branch.
WITH kept AS (
    SELECT *
    FROM bank_contacts
    WHERE deposit IN ('yes', 'no') AND COLUMNS('^(age|balance|contact_day|duration|campaign|pdays|previous)$') IS NOT NULL
), margins AS (
    SELECT t.model_id, r.branch_id, r.deposit, sum(t.weight * CASE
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
    GROUP BY t.model_id, r.row_no, r.branch_id, r.deposit
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY branch_id ORDER BY margin)
              + (count(*) OVER (PARTITION BY branch_id, margin) - 1) / 2 AS mid_rank
    FROM margins
)
SELECT branch_id, count(*) AS row_count, count(*) FILTER (deposit = 'yes') AS yes_rows,
       count(*) FILTER ((margin > 0) = (deposit = 'yes')) / row_count AS accuracy,
       (sum(mid_rank) FILTER (deposit = 'yes') - yes_rows * (yes_rows + 1) / 2)
           / nullif(yes_rows * (row_count - yes_rows), 0) AS auc
FROM ranked
WHERE branch_id IS NOT NULL
GROUP BY branch_id
