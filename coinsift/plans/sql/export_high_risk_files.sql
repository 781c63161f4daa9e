-- Every high-risk transaction, once per file format.
SELECT unnest(['csv', 'json', 'parquet']) AS file_format,
       transaction_id,
       coalesce(user_id, 0) AS user_id,
       amount,
       coalesce(usd_amount, 0)::DECIMAL(18, 2) AS usd_amount,
       risk_score::DOUBLE::FLOAT AS risk_score,
       coalesce(flag_reason, '') AS flag_reason,
       date_trunc('millisecond', created_at::TIMESTAMP) AS created_at
FROM src_transactions
WHERE risk_score > 70
