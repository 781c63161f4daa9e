-- The current accepted version of each of the alerts, cleaned.
SELECT alert_id,
       transaction_id,
       user_id,
       coalesce(nullif(alert_type, ''), 'unknown') AS alert_type,
       coalesce(nullif(severity, ''), 'low') AS severity,
       coalesce(description, '') AS description,
       coalesce(nullif(status, ''), 'open') AS status,
       assigned_to,
       date_trunc('millisecond', created_at::TIMESTAMP) AS created_at,
       date_trunc('millisecond', resolved_at::TIMESTAMP) AS resolved_at
FROM (FROM src_alerts UNION ALL BY NAME FROM alert_feed)
WHERE (
    transaction_id IS NULL OR user_id IS NULL OR created_at IS NULL
    OR least(alert_id, transaction_id, user_id, assigned_to) < 0
) IS NOT TRUE
QUALIFY row_number() OVER (
    PARTITION BY alert_id
    ORDER BY received_at DESC NULLS LAST
) = 1
