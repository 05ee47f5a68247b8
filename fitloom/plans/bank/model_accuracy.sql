-- Confusion counts of every stored deposit model.
WITH kept AS (
    SELECT *, unnest((SELECT list(DISTINCT model_id) FROM logistic_terms)) AS model_id
    FROM bank_contacts
    WHERE deposit IN ('yes', 'no') AND COLUMNS('^(age|balance|contact_day|duration|campaign|pdays|previous)$') IS NOT NULL
), margins AS (
    SELECT t.model_id, r.deposit, sum(t.weight * CASE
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
    JOIN logistic_terms t ON t.model_id = r.model_id
    GROUP BY t.model_id, r.row_no, r.deposit
)
SELECT model_id,
       count(*) FILTER (margin > 0 AND deposit = 'yes') AS true_yes,
       count(*) FILTER (margin > 0 AND deposit = 'no') AS false_yes,
       count(*) FILTER (margin <= 0 AND deposit = 'no') AS true_no,
       count(*) FILTER (margin <= 0 AND deposit = 'yes') AS false_no,
       (true_yes + true_no) / nullif(count(margin), 0) AS accuracy, 1 - accuracy AS error_rate
FROM (SELECT DISTINCT model_id FROM logistic_terms) LEFT JOIN margins USING (model_id)
GROUP BY model_id
