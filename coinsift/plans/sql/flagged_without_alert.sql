-- Currently flagged transactions that no alert names.
WITH current_versions AS (
    FROM (FROM src_transactions UNION ALL BY NAME FROM transaction_feed)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY date_trunc('millisecond', updated_at::TIMESTAMP) DESC NULLS LAST,
                 received_at DESC NULLS LAST
    ) = 1
)
SELECT transaction_id,
       coalesce(user_id, 0) AS user_id,
       coalesce(usd_amount, 0)::DECIMAL(18, 2) AS usd_amount,
       coalesce(risk_score, 0)::DOUBLE::FLOAT AS risk_score,
       date_diff('second', created_at::TIMESTAMP, TIMESTAMP '2025-04-08') AS waiting_seconds
FROM current_versions
ANTI JOIN src_alerts USING (transaction_id)
ANTI JOIN alert_feed USING (transaction_id)
WHERE is_flagged
