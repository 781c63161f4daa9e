-- The labelled transactions that model training starts from.
SELECT transaction_id,
       coalesce(user_id, 0) AS user_id,
       coalesce(usd_amount, 0)::DECIMAL(18, 2) AS usd_amount,
       coalesce(risk_score, 0)::DOUBLE::FLOAT AS risk_score,
       if(is_flagged, 1, 0) AS label,
       coalesce(nullif(country_code, ''), 'XX') AS country_code,
       coalesce(nullif(transaction_type, ''), 'unknown') AS transaction_type
FROM src_transactions
