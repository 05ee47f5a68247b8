-- The five payments with the lowest ids.
SELECT payment_id, v1, v2, v3, v4 FROM card_payments ORDER BY payment_id LIMIT 5
