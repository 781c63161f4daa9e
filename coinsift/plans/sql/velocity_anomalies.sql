-- Transactions that are at least their user's fifth within an hour.
SELECT transaction_id,
       coalesce(user_id, 0) AS user_id,
       coalesce(usd_amount, 0)::DECIMAL(18, 2) AS usd_amount,
       date_trunc('millisecond', created_at::TIMESTAMP) AS created_at,
       'velocity' AS anomaly_type
FROM src_transactions
WHERE user_id <> 0 AND created_at IS NOT NULL
QUALIFY count(*) OVER (
    PARTITION BY user_id
    ORDER BY date_trunc('millisecond', created_at::TIMESTAMP)
    RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW
) >= 5
