-- The number of rows of the five main tables.
SELECT 'Alerts' AS table_name, count(*) AS count FROM src_alerts
UNION ALL SELECT 'Merchants', count(*) FROM src_merchants
UNION ALL SELECT 'Transactions', count(*) FROM src_transactions
UNION ALL SELECT 'Users', count(*) FROM src_users
UNION ALL SELECT 'Wallets', count(*) FROM src_wallets
ORDER BY 1
