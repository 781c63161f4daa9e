-- The refused versions of all five tables, counted by column and violation.
WITH versions AS (
    SELECT 'users' AS table_name, user_id AS id, *
    FROM (FROM src_users UNION BY NAME FROM user_feed)
    UNION ALL BY NAME
    SELECT 'wallets' AS table_name, wallet_id AS id, *
    FROM (FROM src_wallets UNION BY NAME FROM wallet_feed)
    UNION ALL BY NAME
    SELECT 'merchants' AS table_name, merchant_id AS id, *
    FROM (FROM src_merchants UNION BY NAME FROM merchant_feed)
    UNION ALL BY NAME
    SELECT 'transactions' AS table_name, transaction_id AS id, *
    FROM (FROM src_transactions UNION BY NAME FROM transaction_feed)
    UNION ALL BY NAME
    SELECT 'alerts' AS table_name, alert_id AS id, *
    FROM (FROM src_alerts UNION BY NAME FROM alert_feed)
), faults AS (
    SELECT table_name, id, unnest([
        if(created_at IS NULL, 'created_at:null', NULL),
        if(updated_at IS NULL AND table_name NOT IN ('merchants', 'alerts'),
               'updated_at:null', NULL),
        if(registration_date IS NULL AND table_name = 'users', 'registration_date:null', NULL),
        if(user_id IS NULL AND table_name IN ('wallets', 'alerts'), 'user_id:null', NULL),
        if(transaction_id IS NULL AND table_name = 'alerts', 'transaction_id:null', NULL),
        if(user_id < 0, 'user_id:negative', NULL),
        if(wallet_id < 0, 'wallet_id:negative', NULL),
        if(merchant_id < 0, 'merchant_id:negative', NULL),
        if(transaction_id < 0, 'transaction_id:negative', NULL),
        if(alert_id < 0, 'alert_id:negative', NULL),
        if(from_wallet_id < 0, 'from_wallet_id:negative', NULL),
        if(to_wallet_id < 0, 'to_wallet_id:negative', NULL),
        if(block_number < 0, 'block_number:negative', NULL),
        if(assigned_to < 0, 'assigned_to:negative', NULL),
        if(confirmations NOT BETWEEN 0 AND 65535, 'confirmations:range', NULL),
        if(strlen(country_code) > 2, 'country_code:length', NULL),
        if(ip_address <> ''
           AND NOT regexp_full_match(ip_address || '.', '((25[0-5]|(2[0-4]|1\d|[1-9]|)\d)\.){4}'),
           'ip_address:ipv4', NULL)
    ]) AS fault
    FROM versions
)
SELECT table_name,
       split_part(fault, ':', 1) AS column_name,
       split_part(fault, ':', 2) AS violation,
       count(*) AS row_count,
       count(DISTINCT id) AS id_count
FROM faults
WHERE fault IS NOT NULL
GROUP BY ALL
