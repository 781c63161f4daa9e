-- Statistics per user and day.
SELECT coalesce(user_id, 0) AS user_id,
       created_at::DATE AS day,
       count(*) AS tx_count,
       coalesce(sum(usd_amount), 0)::DECIMAL(28, 2) AS total_volume,
       avg(coalesce(usd_amount, 0)) AS avg_amount,
       max(coalesce(usd_amount, 0)::DECIMAL(18, 2)) AS max_amount,
       count(*) FILTER (is_flagged) AS flagged_count,
       avg(coalesce(risk_score, 0)) AS avg_risk
FROM src_transactions
WHERE created_at IS NOT NULL
GROUP BY 1, 2
