-- Runs of five or more transactions of a user, at most five minutes apart.
WITH dated AS (
    SELECT *, date_trunc('millisecond', created_at::TIMESTAMP) AS made
    FROM src_transactions
    WHERE user_id <> 0 AND created_at IS NOT NULL
), spaced AS (
    SELECT *, made > lag(made) OVER (PARTITION BY user_id ORDER BY made) + INTERVAL 5 MINUTE
            AS pause
    FROM dated
), runs AS (
    SELECT *, count(*) FILTER (pause) OVER (PARTITION BY user_id ORDER BY made) AS run FROM spaced
)
SELECT user_id,
       min(made) AS started_at,
       max(made) AS ended_at,
       count(*) AS tx_count,
       coalesce(sum(usd_amount), 0)::DECIMAL(28, 2) AS total_volume,
       count(*) FILTER (is_flagged) AS flagged_count
FROM runs
GROUP BY user_id, run
HAVING count(*) >= 5
