-- Every user's usual amounts and risk.
SELECT coalesce(user_id, 0) AS user_id,
       count(*) AS transaction_count,
       avg(coalesce(usd_amount, 0)) AS avg_amount,
       stddev_pop(coalesce(usd_amount, 0)) AS std_amount,
       max(coalesce(usd_amount, 0)::DECIMAL(18, 2)) AS max_amount,
       avg(coalesce(risk_score, 0)) AS avg_risk
FROM src_transactions
GROUP BY 1
