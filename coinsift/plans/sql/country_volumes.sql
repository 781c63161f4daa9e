-- The ten countries that send the most money.
SELECT coalesce(nullif(country_code, ''), 'XX') AS country_code,
       count(*) AS tx_count,
       coalesce(sum(usd_amount), 0)::DECIMAL(28, 2) AS total_volume,
       round_even(sum(coalesce(risk_score, 0)::DOUBLE::FLOAT) * 100 / count(*), 0) / 100
           AS avg_risk,
       count(*) FILTER (is_flagged) AS flagged_count
FROM src_transactions
GROUP BY 1
ORDER BY 3 DESC, 1
LIMIT 10
