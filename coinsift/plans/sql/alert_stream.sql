-- One alert per transaction, from the first version to arrive flagged.
SELECT transaction_id,
       coalesce(user_id, 0) AS user_id,
       CASE WHEN reason LIKE '%large%' THEN 'large_transaction'
            WHEN reason LIKE '%country%' THEN 'high_risk_country'
            WHEN reason LIKE '%pattern%' THEN 'suspicious_pattern'
            WHEN reason LIKE '%multiple%' THEN 'multiple_flags'
            ELSE 'unknown' END AS alert_type,
       CASE WHEN risk_score >= 90 THEN 'critical' WHEN risk_score >= 80 THEN 'high'
            ELSE 'medium' END AS severity,
       if(risk_score >= 90, 'investigating', 'open') AS status,
       received_at::TIMESTAMP AS raised_at
FROM (
    SELECT *,
           translate(flag_reason, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS reason
    FROM transaction_feed
)
WHERE is_flagged
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) = 1
