-- Every null in a column that must have a value.
WITH checked(table_name, row_id, column_name) AS (
    SELECT 'users', user_id, unnest([
        if(username IS NULL, 'username', NULL),
        if(email IS NULL, 'email', NULL),
        if(registration_date IS NULL, 'registration_date', NULL),
        if(created_at IS NULL, 'created_at', NULL),
        if(updated_at IS NULL, 'updated_at', NULL)
    ]) FROM src_users
    UNION ALL
    SELECT 'wallets', wallet_id, unnest([
        if(user_id IS NULL, 'user_id', NULL),
        if(wallet_address IS NULL, 'wallet_address', NULL),
        if(currency IS NULL, 'currency', NULL),
        if(created_at IS NULL, 'created_at', NULL),
        if(updated_at IS NULL, 'updated_at', NULL)
    ]) FROM src_wallets
    UNION ALL
    SELECT 'merchants', merchant_id, unnest([
        if(merchant_name IS NULL, 'merchant_name', NULL),
        if(created_at IS NULL, 'created_at', NULL)
    ]) FROM src_merchants
    UNION ALL
    SELECT 'transactions', transaction_id, unnest([
        if(transaction_hash IS NULL, 'transaction_hash', NULL),
        if(amount IS NULL, 'amount', NULL),
        if(currency IS NULL, 'currency', NULL),
        if(transaction_type IS NULL, 'transaction_type', NULL),
        if(created_at IS NULL, 'created_at', NULL),
        if(updated_at IS NULL, 'updated_at', NULL)
    ]) FROM src_transactions
    UNION ALL
    SELECT 'alerts', alert_id, unnest([
        if(transaction_id IS NULL, 'transaction_id', NULL),
        if(user_id IS NULL, 'user_id', NULL),
        if(alert_type IS NULL, 'alert_type', NULL),
        if(created_at IS NULL, 'created_at', NULL)
    ]) FROM src_alerts
)
SELECT * FROM checked WHERE column_name IS NOT NULL
