-- The dated transactions of each month.
SELECT (year(created_at) * 100 + month(created_at))::INT AS ym,
       count(*) AS row_count,
       count(DISTINCT coalesce(user_id, 0)) AS user_count,
       coalesce(sum(usd_amount), 0)::DECIMAL(28, 2) AS total_volume,
       min(date_trunc('millisecond', created_at::TIMESTAMP)) AS first_at,
       max(date_trunc('millisecond', created_at::TIMESTAMP)) AS last_at
FROM src_transactions
WHERE created_at IS NOT NULL
GROUP BY 1
