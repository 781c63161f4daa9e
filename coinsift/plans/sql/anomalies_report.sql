-- Every transaction that one of the five rules catches.
WITH paced AS (
    SELECT *, count(*) OVER (
        PARTITION BY user_id
        ORDER BY date_trunc('millisecond', created_at::TIMESTAMP)
        RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW
    ) AS in_hour
    FROM src_transactions
), vetted AS (
    SELECT *, list_sort(list_distinct([
        if(country_code IN ('RU', 'CN', 'KP'), 'geographic', NULL),
        if(risk_score > 70, 'high_risk', NULL),
        if(usd_amount > 10000000, 'large_amount', NULL),
        if(usd_amount > 0 AND usd_amount % 1000 = 0, 'round_amount', NULL),
        if(user_id <> 0 AND created_at IS NOT NULL AND in_hour >= 5, 'velocity', NULL)
    ])) AS met
    FROM paced
)
SELECT transaction_id,
       coalesce(user_id, 0) AS user_id,
       coalesce(usd_amount, 0)::DECIMAL(18, 2) AS usd_amount,
       date_trunc('millisecond', created_at::TIMESTAMP) AS created_at,
       array_to_string(met, ',') AS anomaly_types,
       len(met)::INT AS rule_count
FROM vetted
WHERE len(met) > 0
