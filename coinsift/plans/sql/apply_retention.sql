-- What each month keeps of the last 45 days.
WITH dated AS (
    SELECT usd_amount, date_trunc('millisecond', created_at::TIMESTAMP) AS created_at
    FROM src_transactions
), vetted AS (
    SELECT *, (created_at < max(created_at) OVER () - INTERVAL 45 DAY) IS NOT TRUE AS kept
    FROM dated
)
SELECT coalesce((year(created_at) * 100 + month(created_at))::INT, 0) AS ym,
       count(*) AS rows_before,
       count(*) FILTER (kept) AS rows_kept,
       coalesce(sum(usd_amount) FILTER (kept), 0)::DECIMAL(28, 2) AS volume_kept,
       CASE rows_kept WHEN 0 THEN 'dropped' WHEN rows_before THEN 'kept'
            ELSE 'trimmed' END AS outcome
FROM vetted
GROUP BY 1
