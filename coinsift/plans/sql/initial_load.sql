-- What loading each snapshot accepts and rejects, and the cursor it ends at.
WITH offered(table_name, id, changed, rejected) AS (
    SELECT 'users', user_id, updated_at, (
        user_id < 0 OR registration_date IS NULL OR created_at IS NULL OR updated_at IS NULL
        OR strlen(country_code) > 2
    ) IS TRUE
    FROM src_users
    UNION ALL
    SELECT 'wallets', wallet_id, updated_at, (
        user_id IS NULL OR created_at IS NULL OR updated_at IS NULL OR least(wallet_id, user_id) < 0
    ) IS TRUE
    FROM src_wallets
    UNION ALL
    SELECT 'merchants', merchant_id, NULL, (
        merchant_id < 0 OR created_at IS NULL OR strlen(country_code) > 2
    ) IS TRUE
    FROM src_merchants
    UNION ALL
    SELECT 'transactions', transaction_id, updated_at, (
        created_at IS NULL OR updated_at IS NULL
        OR least(transaction_id, user_id, from_wallet_id, to_wallet_id, block_number) < 0
        OR confirmations NOT BETWEEN 0 AND 65535 OR strlen(country_code) > 2
        OR ip_address <> ''
           AND NOT regexp_full_match(ip_address || '.', '((25[0-5]|(2[0-4]|1\d|[1-9]|)\d)\.){4}')
    ) IS TRUE
    FROM src_transactions
    UNION ALL
    SELECT 'alerts', alert_id, created_at, (
        transaction_id IS NULL OR user_id IS NULL OR created_at IS NULL
        OR least(alert_id, transaction_id, user_id, assigned_to) < 0
    ) IS TRUE
    FROM src_alerts
)
SELECT table_name,
       count(id) AS source_rows,
       count(id) FILTER (NOT rejected) AS loaded_rows,
       count(id) FILTER (rejected) AS rejected_rows,
       max(changed)::TIMESTAMP AS cursor_at,
       first(id ORDER BY changed DESC, id DESC) FILTER (changed IS NOT NULL) AS cursor_id
FROM (VALUES ('users'), ('wallets'), ('merchants'), ('transactions'), ('alerts')) names(table_name)
LEFT JOIN offered USING (table_name)
GROUP BY 1
