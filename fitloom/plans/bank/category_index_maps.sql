-- Every category's frequency, and its index by falling frequency.
SELECT column_name, category, count(*) AS frequency,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INTEGER AS category_index
FROM (UNPIVOT bank_contacts ON job, marital, education, in_default, housing, loan, contact, poutcome, deposit
      INTO NAME column_name VALUE category)
GROUP BY column_name, category
