-- The user's number of transactions in the hour up to each transaction.
WITH dated AS (
    SELECT transaction_id, user_id, date_trunc('millisecond', created_at::TIMESTAMP) AS created_at
    FROM src_transactions
    WHERE user_id <> 0 AND created_at IS NOT NULL
)
SELECT *, count(*) OVER trailing_hour AS tx_in_window
FROM dated
WINDOW trailing_hour AS (
    PARTITION BY user_id ORDER BY created_at RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW
)
