-- One current row per record: its latest message if it has any, else its row in the bank records.
WITH latest AS (
    SELECT * FROM bank_arrivals QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, message_id DESC) = 1
)
SELECT * EXCLUDE (message_id, changed_at, received_at), message_id,
       CASE WHEN id IN (SELECT id FROM bank_contacts) THEN 'updated' ELSE 'inserted' END AS origin
FROM latest
UNION ALL
SELECT DISTINCT *, NULL, 'kept' FROM bank_contacts ANTI JOIN latest USING (id)
