-- The decided payments whose features are all finite floats.
WITH vectors AS (
    SELECT payment_id, [try_cast(v AS FLOAT) FOR v IN [*COLUMNS(* EXCLUDE (payment_id, fraud_class))]] AS features,
           fraud_class::FLOAT AS label
    FROM card_payments
    WHERE fraud_class IN (0, 1)
)
SELECT * FROM vectors WHERE list_bool_and([coalesce(isfinite(v), false) FOR v IN features])
