-- Every link between a known transaction and a known merchant.
SELECT id AS link_id,
       transaction_id,
       coalesce(user_id, 0) AS user_id,
       coalesce(usd_amount, 0)::DECIMAL(18, 2) AS usd_amount,
       date_trunc('millisecond', t.created_at::TIMESTAMP) AS created_at,
       payment_method,
       merchant_id,
       merchant_name,
       coalesce(nullif(merchant_category, ''), 'general') AS merchant_category,
       coalesce(nullif(risk_level, ''), 'low') AS risk_level
FROM merchant_transactions
JOIN src_transactions t USING (transaction_id)
JOIN src_merchants USING (merchant_id)
