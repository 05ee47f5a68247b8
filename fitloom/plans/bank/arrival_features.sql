-- Each message's vector under the encoding of the bank records, or why it has none.
WITH kept AS (
    SELECT * FROM bank_contacts
    WHERE COLUMNS('^(job|marital|education|housing|loan|poutcome|age|balance|duration|campaign|pdays|previous)$') IS NOT NULL
), counts AS (
    SELECT column_name, category, count(*) AS frequency
    FROM (UNPIVOT kept ON job, marital, education, housing, loan, poutcome
          INTO NAME column_name VALUE category)
    GROUP BY ALL
), ranked AS (
    SELECT column_name, list(category ORDER BY frequency DESC, category) AS categories FROM counts GROUP BY ALL
)
SELECT message_id,
       CASE WHEN list_count([job, marital, education, housing, loan, poutcome])
                 + list_count([age, balance, duration, campaign, pdays, previous]) < 12 THEN 'null_input'
       WHEN (job NOT IN known['job'])::INTEGER
           + (marital NOT IN known['marital'])::INTEGER
           + (education NOT IN known['education'])::INTEGER
           + (housing NOT IN known['housing'])::INTEGER
           + (loan NOT IN known['loan'])::INTEGER
           + (poutcome NOT IN known['poutcome'])::INTEGER = 0 THEN 'ok'
       ELSE 'unseen_category' END AS status,
       CASE WHEN status = 'ok' THEN flatten([
           [(c = job)::DOUBLE FOR c IN known['job'][:-2]],
           [(c = marital)::DOUBLE FOR c IN known['marital'][:-2]],
           [(c = education)::DOUBLE FOR c IN known['education'][:-2]],
           [(c = housing)::DOUBLE FOR c IN known['housing'][:-2]],
           [(c = loan)::DOUBLE FOR c IN known['loan'][:-2]],
           [(c = poutcome)::DOUBLE FOR c IN known['poutcome'][:-2]],
           [age, balance, duration, campaign, pdays, previous]::DOUBLE[]]) END AS features
FROM (SELECT *, (SELECT map(list(column_name), list(categories)) FROM ranked) AS known
      FROM (SELECT DISTINCT * FROM bank_arrivals))
