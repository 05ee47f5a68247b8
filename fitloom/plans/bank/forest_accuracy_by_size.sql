-- The accuracy of the stored forest's first tree, its first two trees, and so on.
WITH RECURSIVE kept AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM bank_contacts
    WHERE COLUMNS('^(in_default|age|balance|contact_day|duration|campaign|pdays|previous)$') IS NOT NULL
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
), decisions AS (
    SELECT in_default, row_number() OVER first_trees AS num_trees,
           CASE WHEN sum(yes_share) OVER first_trees > num_trees / 2 THEN 'yes' ELSE 'no' END AS predicted
    FROM leaves JOIN kept USING (row_no)
    WINDOW first_trees AS (PARTITION BY row_no ORDER BY tree_no)
), sizes AS (
    SELECT row_number() OVER () AS num_trees FROM forest_nodes WHERE node_no = 1
)
SELECT num_trees::INTEGER AS num_trees, count(predicted) AS row_count,
       count(*) FILTER (predicted = in_default) AS right_rows,
       right_rows / nullif(row_count, 0) AS accuracy, 1 - accuracy AS error_rate
FROM sizes LEFT JOIN decisions USING (num_trees)
GROUP BY sizes.num_trees
