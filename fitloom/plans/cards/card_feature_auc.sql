-- Each card feature's ROC area, by the rank-sum formula.
WITH cells AS (
    SELECT feature, value + 0.0 AS value, fraud_class
    FROM (UNPIVOT card_payments ON COLUMNS(* EXCLUDE (payment_id, fraud_class)) INTO NAME feature VALUE value)
    WHERE fraud_class IN (0, 1) AND isfinite(value)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
              + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
    FROM cells
), features AS (
    SELECT unnest(['v' || n FOR n IN range(1, 29)] || ['amount']) AS feature
)
SELECT feature, count(*) FILTER (fraud_class = 1) AS fraud_rows, count(*) FILTER (fraud_class = 0) AS honest_rows,
       (sum(mid_rank) FILTER (fraud_class = 1) - fraud_rows * (fraud_rows + 1) / 2)
           / nullif(fraud_rows * honest_rows, 0) AS auc
FROM features LEFT JOIN ranked USING (feature)
GROUP BY feature
