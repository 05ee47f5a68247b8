-- The complete bank records, each with its one-hot and number slots.
WITH kept AS (
    SELECT * EXCLUDE (branch_id, contact_month) FROM bank_contacts
    WHERE COLUMNS(* EXCLUDE (branch_id, contact_month)) IS NOT NULL
), counts AS (
    SELECT column_name, category, count(*) AS frequency
    FROM (UNPIVOT kept ON job, marital, education, in_default, housing, loan, contact, poutcome, deposit
          INTO NAME column_name VALUE category)
    GROUP BY ALL
), ranked AS (
    SELECT column_name, list(category ORDER BY frequency DESC, category) AS categories FROM counts GROUP BY ALL
)
SELECT id,
       flatten([
           [(c = job)::DOUBLE FOR c IN known['job'][:-2]],
           [(c = marital)::DOUBLE FOR c IN known['marital'][:-2]],
           [(c = education)::DOUBLE FOR c IN known['education'][:-2]],
           [(c = in_default)::DOUBLE FOR c IN known['in_default'][:-2]],
           [(c = housing)::DOUBLE FOR c IN known['housing'][:-2]],
           [(c = loan)::DOUBLE FOR c IN known['loan'][:-2]],
           [(c = contact)::DOUBLE FOR c IN known['contact'][:-2]],
           [(c = poutcome)::DOUBLE FOR c IN known['poutcome'][:-2]],
           [(c = deposit)::DOUBLE FOR c IN known['deposit'][:-2]],
           [age, balance, contact_day, duration, campaign, pdays, previous]::DOUBLE[]]) AS features,
       * EXCLUDE (id, known)
FROM (SELECT *, (SELECT map(list(column_name), list(categories)) FROM ranked) AS known FROM kept)
