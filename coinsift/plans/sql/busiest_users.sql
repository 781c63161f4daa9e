-- Rounded statistics of the ten users with the most transactions.
SELECT coalesce(user_id, 0) AS user_id,
       count(*) AS total_tx,
       round_even((sum(coalesce(usd_amount, 0)) * 100)::DOUBLE / count(*), 0) / 100 AS avg_amount,
       round_even(stddev_pop(coalesce(usd_amount, 0)::DECIMAL(28, 2) * 100), 0) / 100 AS std_amount,
       max(coalesce(usd_amount, 0)::DECIMAL(18, 2)) AS max_amount,
       count(*) FILTER (is_flagged) AS flagged_count,
       round_even(sum(coalesce(risk_score, 0)::DOUBLE::FLOAT) * 100 / count(*), 0) / 100
           AS avg_risk_score
FROM src_transactions
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 10
