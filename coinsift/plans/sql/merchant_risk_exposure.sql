-- Merchants ranked within their risk level by flagged volume.
WITH payments AS (
    SELECT DISTINCT merchant_id, transaction_id, user_id, usd_amount, is_flagged
    FROM merchant_transactions
    JOIN src_transactions USING (transaction_id)
), exposure AS (
    SELECT merchant_id,
           coalesce(nullif(risk_level, ''), 'low') AS risk_level,
           count(transaction_id) AS payment_count,
           count(DISTINCT nullif(user_id, 0)) AS payer_count,
           coalesce(sum(usd_amount), 0)::DECIMAL(28, 2) AS total_volume,
           coalesce(sum(usd_amount) FILTER (is_flagged), 0)::DECIMAL(28, 2) AS flagged_volume
    FROM src_merchants
    LEFT JOIN payments USING (merchant_id)
    GROUP BY 1, 2
)
SELECT *, rank() OVER (PARTITION BY risk_level ORDER BY flagged_volume DESC) AS level_rank
FROM exposure
