-- The user's number of transactions on each transaction's day.
SELECT transaction_id,
       user_id,
       created_at::DATE AS day,
       count(*) OVER (PARTITION BY user_id, created_at::DATE) AS tx_per_day
FROM src_transactions
WHERE user_id <> 0 AND created_at IS NOT NULL
