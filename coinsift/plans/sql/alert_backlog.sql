-- The alert queue by severity and status.
WITH queue AS (
    SELECT coalesce(nullif(severity, ''), 'low') AS severity,
           coalesce(nullif(status, ''), 'open') AS status,
           transaction_id,
           assigned_to,
           date_trunc('millisecond', created_at::TIMESTAMP) AS opened,
           date_trunc('millisecond', resolved_at::TIMESTAMP) AS closed
    FROM src_alerts
), exposure AS (
    SELECT severity, named.status, sum(usd_amount) AS usd
    FROM (SELECT DISTINCT severity, status, transaction_id FROM queue) named
    JOIN src_transactions USING (transaction_id)
    GROUP BY 1, 2
)
SELECT severity,
       status,
       count(*) AS alert_count,
       count(*) FILTER (assigned_to IS NULL) AS unassigned_count,
       coalesce(any_value(usd), 0)::DECIMAL(28, 2) AS exposure_usd,
       min(opened) AS oldest_created_at,
       avg(date_diff('millisecond', opened, closed)) FILTER (closed >= opened) / 1000
           AS avg_resolve_seconds
FROM queue
LEFT JOIN exposure USING (severity, status)
GROUP BY 1, 2
