-- The mean risk score of each transaction's country.
SELECT transaction_id,
       coalesce(nullif(country_code, ''), 'XX') AS country_code,
       avg(coalesce(risk_score, 0)) OVER (PARTITION BY coalesce(nullif(country_code, ''), 'XX'))
           AS country_risk
FROM src_transactions
