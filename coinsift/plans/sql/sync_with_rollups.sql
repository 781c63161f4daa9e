-- Each day's figures after each cycle, computed afresh from the versions accepted by then.
WITH accepted AS (
    SELECT *, CASE
        WHEN received_at IS NULL THEN 0
        WHEN received_at::TIMESTAMP < TIMESTAMP '2025-04-01' THEN 1
        ELSE 2
    END AS taken_in
    FROM (FROM src_transactions UNION ALL BY NAME FROM transaction_feed)
    WHERE (
        created_at IS NULL OR updated_at IS NULL
        OR least(transaction_id, user_id, from_wallet_id, to_wallet_id, block_number) < 0
        OR confirmations NOT BETWEEN 0 AND 65535 OR strlen(country_code) > 2
        OR ip_address <> ''
           AND NOT regexp_full_match(ip_address || '.', '((25[0-5]|(2[0-4]|1\d|[1-9]|)\d)\.){4}')
    ) IS NOT TRUE
), held AS (
    SELECT cycle_no,
           created_at::TIMESTAMP::DATE AS day,
           date_trunc('hour', created_at::TIMESTAMP) AS hour,
           coalesce(user_id, 0) AS sender,
           coalesce(usd_amount, 0) AS usd,
           coalesce(risk_score, 0) AS risk,
           is_flagged
    FROM accepted JOIN unnest([0, 1, 2]) cycles(cycle_no) ON taken_in <= cycle_no
    QUALIFY row_number() OVER (
        PARTITION BY cycle_no, transaction_id
        ORDER BY date_trunc('millisecond', updated_at::TIMESTAMP) DESC, received_at DESC NULLS LAST
    ) = 1
), weighed AS (
    SELECT *,
           count(*) OVER (PARTITION BY cycle_no, hour) AS in_hour,
           sum(usd) OVER (PARTITION BY cycle_no, day, sender) AS sender_volume
    FROM held
)
SELECT cycle_no,
       day,
       count(*) AS total_transactions,
       sum(usd)::DECIMAL(28, 2) AS total_volume_usd,
       count(*) FILTER (is_flagged) AS flagged_transactions,
       sum(risk)::DOUBLE / count(*) AS avg_risk_score,
       first(hour ORDER BY in_hour DESC, hour) AS peak_hour,
       count(DISTINCT sender) AS active_users,
       max(sender_volume)::DECIMAL(28, 2) AS top_user_volume
FROM weighed
GROUP BY cycle_no, day
