-- Every category's messages, first sighting and index.
WITH messages AS (
    SELECT DISTINCT * FROM bank_arrivals
)
SELECT column_name, category, count(*) AS frequency, make_timestamp(epoch_us(min(changed_at))) AS first_seen,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INTEGER AS category_index
FROM (UNPIVOT messages ON job, marital, education, in_default, housing, loan, contact, poutcome, deposit
      INTO NAME column_name VALUE category)
GROUP BY column_name, category
