-- Amounts over three deviations above their user's mean, compared in whole numbers.
WITH baselines AS (
    SELECT user_id, count(*) AS n, sum(cents) AS total, sum(cents * cents) AS squares
    FROM (SELECT user_id, (coalesce(usd_amount, 0)::DECIMAL(28, 2) * 100)::HUGEINT AS cents
          FROM src_transactions)
    WHERE user_id <> 0
    GROUP BY 1
    HAVING min(cents) < max(cents)
), measured AS (
    SELECT *, n * (coalesce(usd_amount, 0)::DECIMAL(28, 2) * 100)::HUGEINT - total AS excess
    FROM src_transactions
    JOIN baselines USING (user_id)
)
SELECT transaction_id,
       coalesce(user_id, 0) AS user_id,
       coalesce(usd_amount, 0)::DECIMAL(18, 2) AS usd_amount,
       date_trunc('millisecond', created_at::TIMESTAMP) AS created_at,
       'above_baseline' AS anomaly_type
FROM measured
WHERE excess > 0 AND excess * excess > 9 * (n * squares - total * total)
