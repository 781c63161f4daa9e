-- The share of transactions in each risk band.
SELECT CASE WHEN risk_score > 70 THEN 'high' WHEN risk_score > 30 THEN 'medium' ELSE 'normal' END
           AS band,
       count(*) AS tx_count,
       100 * count(*) / (SELECT count(*) FROM src_transactions) AS pct
FROM src_transactions
GROUP BY 1
