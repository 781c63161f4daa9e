-- The feed's versions that meet a rule or stand out from their sender's history.
WITH baselines AS (
    SELECT user_id, count(*) AS n, sum(cents) AS total, sum(cents * cents) AS squares
    FROM (SELECT user_id, (coalesce(usd_amount, 0)::DECIMAL(28, 2) * 100)::HUGEINT AS cents
          FROM src_transactions)
    WHERE user_id <> 0
    GROUP BY 1
    HAVING min(cents) < max(cents)
), measured AS (
    SELECT DISTINCT *, n * (coalesce(usd_amount, 0)::DECIMAL(28, 2) * 100)::HUGEINT - total
            AS excess
    FROM transaction_feed
    LEFT JOIN baselines USING (user_id)
)
SELECT transaction_id,
       received_at::TIMESTAMP AS received_at,
       coalesce(user_id, 0) AS user_id,
       coalesce(usd_amount, 0)::DECIMAL(18, 2) AS usd_amount,
       concat_ws(',',
           if(excess > 0 AND excess * excess > 9 * (n * squares - total * total),
              'above_baseline', NULL),
           if(country_code IN ('RU', 'CN', 'KP'), 'geographic', NULL),
           if(risk_score > 70, 'high_risk', NULL),
           if(usd_amount > 10000000, 'large_amount', NULL),
           if(usd_amount > 0 AND usd_amount % 1000 = 0, 'round_amount', NULL)
       ) AS anomaly_types
FROM measured
WHERE anomaly_types <> ''
