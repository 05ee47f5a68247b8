-- The stored forest's score for each record's latest message.
WITH RECURSIVE latest AS (
    SELECT * FROM bank_arrivals QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, message_id DESC) = 1
), kept AS MATERIALIZED (
    SELECT *, id AS row_no FROM latest WHERE COLUMNS('^(age|balance|contact_day|duration|campaign|pdays|previous)$') IS NOT NULL
), walk AS (
    SELECT row_no, unnest((SELECT list(DISTINCT tree_no) FROM forest_nodes)) AS tree_no, 1 AS node_no FROM kept
    UNION ALL
    SELECT row_no, tree_no, 2 * node_no + coalesce(
               n.threshold < CASE n.feature
                   WHEN 'age' THEN r.age WHEN 'balance' THEN r.balance WHEN 'contact_day' THEN r.contact_day
                   WHEN 'duration' THEN r.duration WHEN 'campaign' THEN r.campaign WHEN 'pdays' THEN r.pdays
                   WHEN 'previous' THEN r.previous END,
               n.category = CASE n.feature
                   WHEN 'job' THEN r.job WHEN 'marital' THEN r.marital WHEN 'education' THEN r.education
                   WHEN 'in_default' THEN r.in_default WHEN 'housing' THEN r.housing WHEN 'loan' THEN r.loan
                   WHEN 'contact' THEN r.contact WHEN 'contact_month' THEN r.contact_month
                   WHEN 'poutcome' THEN r.poutcome WHEN 'deposit' THEN r.deposit END,
               false)::INTEGER
    FROM walk JOIN forest_nodes n USING (tree_no, node_no) JOIN kept r USING (row_no)
    WHERE n.feature IS NOT NULL
), leaves AS (
    SELECT row_no, tree_no, yes_share FROM walk JOIN forest_nodes USING (tree_no, node_no) WHERE feature IS NULL
)
SELECT id, message_id, make_timestamp(epoch_us(changed_at)) AS changed_at,
       sum(yes_share) / count(*) AS probability, (probability > 0.5)::DOUBLE AS prediction
FROM latest LEFT JOIN leaves ON row_no = id
GROUP BY id, message_id, latest.changed_at
