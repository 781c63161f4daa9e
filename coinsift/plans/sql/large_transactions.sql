-- The ten largest transactions above one million dollars.
SELECT transaction_id,
       coalesce(user_id, 0) AS user_id,
       coalesce(nullif(currency, ''), 'BTC') AS currency,
       usd_amount,
       coalesce(nullif(transaction_type, ''), 'unknown') AS transaction_type,
       date_trunc('millisecond', created_at::TIMESTAMP) AS created_at
FROM src_transactions
WHERE usd_amount > 1000000
ORDER BY usd_amount DESC, transaction_id
LIMIT 10
