-- One row of totals over all transactions.
SELECT count(*) AS total_tx,
       count(DISTINCT coalesce(user_id, 0)) AS unique_users,
       coalesce(sum(usd_amount), 0)::DECIMAL(28, 2) AS total_volume,
       round_even((sum(coalesce(usd_amount, 0)) * 100)::DOUBLE / count(*), 0) / 100 AS avg_amount,
       count(*) FILTER (is_flagged) AS flagged_tx,
       round_even(sum(coalesce(risk_score, 0)::DOUBLE::FLOAT) * 100 / count(*), 0) / 100 AS avg_risk
FROM src_transactions
