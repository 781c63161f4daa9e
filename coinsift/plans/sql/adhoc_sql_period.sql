-- Two weeks of transactions by currency and type.
SELECT coalesce(nullif(currency, ''), 'BTC') AS currency,
       coalesce(nullif(transaction_type, ''), 'unknown') AS transaction_type,
       count(*) AS tx_count,
       coalesce(sum(amount), 0)::DECIMAL(30, 8) AS total_amount,
       coalesce(sum(fee), 0)::DECIMAL(30, 8) AS total_fee,
       coalesce(sum(usd_amount), 0)::DECIMAL(28, 2) AS total_volume
FROM src_transactions
WHERE created_at::DATE BETWEEN DATE '2025-01-25' AND DATE '2025-02-07'
GROUP BY 1, 2
