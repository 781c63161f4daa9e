-- Transactions sent from a country on the watch list.
SELECT transaction_id,
       coalesce(user_id, 0) AS user_id,
       coalesce(usd_amount, 0)::DECIMAL(18, 2) AS usd_amount,
       date_trunc('millisecond', created_at::TIMESTAMP) AS created_at,
       'geographic' AS anomaly_type
FROM src_transactions
WHERE country_code IN ('RU', 'CN', 'KP')
