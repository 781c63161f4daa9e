-- Users with five or more events in an hour that starts on a five-minute mark.
WITH arrivals AS (
    SELECT DISTINCT transaction_id, user_id, date_trunc('millisecond', created_at::TIMESTAMP)
            AS made
    FROM transaction_feed
    WHERE user_id <> 0 AND created_at IS NOT NULL
), windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, made) - to_minutes(unnest(range(0, 60, 5)))
            AS window_start
    FROM arrivals
)
SELECT user_id,
       window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS tx_count,
       date_diff('second', min(made), max(made)) AS time_span
FROM windowed
GROUP BY 1, 2
HAVING count(*) >= 5
