-- The 1,000 oldest rows of each polled table.
WITH polled(table_name, row_id, created_at) AS (
    SELECT 'users', user_id, created_at FROM src_users
    UNION ALL SELECT 'wallets', wallet_id, created_at FROM src_wallets
    UNION ALL SELECT 'transactions', transaction_id, created_at FROM src_transactions
    UNION ALL SELECT 'alerts', alert_id, created_at FROM src_alerts
)
SELECT table_name,
       row_id,
       row_number() OVER (PARTITION BY table_name ORDER BY created_at NULLS LAST, row_id)::INT
           AS row_no,
       created_at::TIMESTAMP AS created_at
FROM polled
QUALIFY row_no <= 1000
