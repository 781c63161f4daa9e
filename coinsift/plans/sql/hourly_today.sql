-- The hourly metrics of the day of the last transaction.
SELECT date_trunc('hour', created_at::TIMESTAMP) AS hour,
       count(*) AS total_transactions,
       coalesce(sum(usd_amount), 0)::DECIMAL(28, 2) AS total_volume_usd,
       count(*) FILTER (is_flagged) AS flagged_transactions,
       avg(coalesce(risk_score, 0)) AS avg_risk_score
FROM src_transactions
WHERE created_at::DATE = (SELECT max(created_at)::DATE FROM src_transactions)
GROUP BY 1
ORDER BY 1 DESC
