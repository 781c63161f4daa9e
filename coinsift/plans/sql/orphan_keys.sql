-- Every foreign key value without a parent.
WITH unmatched(child_table, row_id, column_name, parent_table, missing_id) AS (
    SELECT 'src_wallets', wallet_id, 'user_id', 'src_users', user_id
    FROM src_wallets c ANTI JOIN src_users p ON c.user_id = p.user_id
    UNION ALL
    SELECT 'src_transactions', transaction_id, 'user_id', 'src_users', user_id
    FROM src_transactions c ANTI JOIN src_users p ON c.user_id = p.user_id
    UNION ALL
    SELECT 'src_transactions', transaction_id, 'from_wallet_id', 'src_wallets', from_wallet_id
    FROM src_transactions c ANTI JOIN src_wallets p ON c.from_wallet_id = p.wallet_id
    UNION ALL
    SELECT 'src_alerts', alert_id, 'user_id', 'src_users', user_id
    FROM src_alerts c ANTI JOIN src_users p ON c.user_id = p.user_id
    UNION ALL
    SELECT 'src_alerts', alert_id, 'transaction_id', 'src_transactions', transaction_id
    FROM src_alerts c ANTI JOIN src_transactions p ON c.transaction_id = p.transaction_id
    UNION ALL
    SELECT 'merchant_transactions', id, 'transaction_id', 'src_transactions', transaction_id
    FROM merchant_transactions c ANTI JOIN src_transactions p ON c.transaction_id = p.transaction_id
    UNION ALL
    SELECT 'merchant_transactions', id, 'merchant_id', 'src_merchants', merchant_id
    FROM merchant_transactions c ANTI JOIN src_merchants p ON c.merchant_id = p.merchant_id
)
SELECT * FROM unmatched WHERE missing_id IS NOT NULL
