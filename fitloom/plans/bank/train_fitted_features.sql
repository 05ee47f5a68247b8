-- Both sides of the keyed split, encoded with the categories of the training side.
WITH kept AS (
    SELECT *, CASE WHEN ('0x' || md5('split:' || id)[:8])::BIGINT / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS side
    FROM bank_contacts
    WHERE COLUMNS('^(job|marital|education|housing|loan|poutcome|age|balance|duration|campaign|pdays|previous)$') IS NOT NULL
), training AS (
    SELECT * FROM kept WHERE side = 'train'
), counts AS (
    SELECT column_name, category, count(*) AS frequency
    FROM (UNPIVOT training ON job, marital, education, housing, loan, poutcome
          INTO NAME column_name VALUE category)
    GROUP BY ALL
), ranked AS (
    SELECT column_name, list(category ORDER BY frequency DESC, category) AS categories FROM counts GROUP BY ALL
)
SELECT id, side,
       flatten([
           [(c = job)::DOUBLE FOR c IN known['job'][:-2]],
           [(c = marital)::DOUBLE FOR c IN known['marital'][:-2]],
           [(c = education)::DOUBLE FOR c IN known['education'][:-2]],
           [(c = housing)::DOUBLE FOR c IN known['housing'][:-2]],
           [(c = loan)::DOUBLE FOR c IN known['loan'][:-2]],
           [(c = poutcome)::DOUBLE FOR c IN known['poutcome'][:-2]],
           [age, balance, duration, campaign, pdays, previous]::DOUBLE[]]) AS features,
       (job NOT IN known['job'])::INTEGER
           + (marital NOT IN known['marital'])::INTEGER
           + (education NOT IN known['education'])::INTEGER
           + (housing NOT IN known['housing'])::INTEGER
           + (loan NOT IN known['loan'])::INTEGER
           + (poutcome NOT IN known['poutcome'])::INTEGER AS unseen
FROM (SELECT *, (SELECT map(list(column_name), list(categories)) FROM ranked) AS known FROM kept)
