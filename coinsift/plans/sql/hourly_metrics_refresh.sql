-- The hourly rollup of the current versions, rebuilt from nothing.
WITH current_versions AS (
    FROM (FROM src_transactions UNION ALL BY NAME FROM transaction_feed)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY date_trunc('millisecond', updated_at::TIMESTAMP) DESC NULLS LAST,
                 received_at DESC NULLS LAST
    ) = 1
)
SELECT date_trunc('hour', created_at::TIMESTAMP) AS hour,
       count(*) AS total_transactions,
       coalesce(sum(usd_amount), 0)::DECIMAL(28, 2) AS total_volume_usd,
       count(*) FILTER (is_flagged) AS flagged_transactions,
       avg(coalesce(risk_score, 0)) AS avg_risk_score
FROM current_versions
WHERE created_at IS NOT NULL
GROUP BY 1
