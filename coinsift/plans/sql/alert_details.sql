-- Every alert with its transaction's amount and score and its user's name.
WITH amounts AS (
    SELECT transaction_id,
           coalesce(usd_amount, 0)::DECIMAL(18, 2) AS usd_amount,
           coalesce(risk_score, 0)::DOUBLE::FLOAT AS risk_score
    FROM src_transactions
)
SELECT alert_id, transaction_id, user_id,
       coalesce(nullif(alert_type, ''), 'unknown') AS alert_type,
       coalesce(nullif(severity, ''), 'low') AS severity,
       coalesce(nullif(status, ''), 'open') AS status,
       amounts.usd_amount, amounts.risk_score, username
FROM src_alerts
LEFT JOIN amounts USING (transaction_id)
LEFT JOIN src_users USING (user_id)
