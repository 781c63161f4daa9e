-- Users with five or more transactions in the hour up to the last transaction.
WITH dated AS (
    SELECT coalesce(user_id, 0) AS user_id, date_trunc('millisecond', created_at::TIMESTAMP) AS made
    FROM src_transactions
)
SELECT user_id, count(*) AS tx_count, date_diff('second', min(made), max(made)) AS time_span
FROM dated
WHERE made >= (SELECT max(made) - INTERVAL 1 HOUR FROM dated)
GROUP BY 1
HAVING count(*) >= 5
ORDER BY 2 DESC, 1
