-- Each category's rows on the training and the test side.
WITH sides AS (
    SELECT *, ('0x' || md5('split:' || id)[:8])::BIGINT / 4294967296.0 < 0.7 AS trains FROM bank_contacts
)
SELECT column_name, category, count(*) FILTER (trains) AS train_rows, count(*) FILTER (NOT trains) AS test_rows,
       test_rows / count(*) AS test_share
FROM (UNPIVOT sides ON job, marital, education, in_default, housing, loan, contact, poutcome, deposit
      INTO NAME column_name VALUE category)
GROUP BY column_name, category
