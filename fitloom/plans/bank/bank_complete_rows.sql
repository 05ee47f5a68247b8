-- The bank records with no null in the eight required columns.
SELECT * EXCLUDE (branch_id, contact_month)
FROM bank_contacts
WHERE COLUMNS('^(in_default|age|duration|pdays|previous|campaign|balance|contact_day)$') IS NOT NULL
