-- The seconds since the same user's previous transaction.
WITH dated AS (
    SELECT transaction_id, user_id, date_trunc('millisecond', created_at::TIMESTAMP) AS created_at
    FROM src_transactions
    WHERE user_id <> 0 AND created_at IS NOT NULL
)
SELECT *, date_diff('second', lag(created_at) OVER in_order, created_at) AS seconds_since_last
FROM dated
WINDOW in_order AS (PARTITION BY user_id ORDER BY created_at, transaction_id)
