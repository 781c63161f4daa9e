-- The transaction feed's latency, repeats and rows behind the cursor, per hour.
WITH versions AS (
    SELECT transaction_id, received_at, updated_at, count(*) AS deliveries
    FROM transaction_feed
    GROUP BY ALL
), timed AS (
    SELECT *,
           (epoch_us(received_at) - epoch_us(updated_at)) / 1e6 AS lag_seconds,
           max(updated_at) OVER (
               ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS cursor_at
    FROM versions
)
SELECT date_trunc('hour', received_at::TIMESTAMP) AS hour,
       sum(deliveries)::BIGINT AS delivered_rows,
       count(*) AS distinct_rows,
       avg(lag_seconds) AS avg_lag_seconds,
       max(lag_seconds) AS max_lag_seconds,
       count(*) FILTER (lag_seconds >= 5) AS slow_rows,
       count(*) FILTER (updated_at <= cursor_at) AS behind_cursor_rows
FROM timed
GROUP BY 1
