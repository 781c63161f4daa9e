-- The keys by which each snapshot differs from the source's present state.
WITH pairs(table_name, source_id, target_id, differs) AS (
    SELECT 'users', s.user_id, t.user_id, s IS DISTINCT FROM t
    FROM (
        SELECT * EXCLUDE (received_at)
        FROM (FROM src_users UNION ALL BY NAME FROM user_feed)
        QUALIFY row_number() OVER (
            PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, received_at DESC NULLS LAST
        ) = 1
    ) s
    FULL JOIN src_users t ON s.user_id = t.user_id
    UNION ALL
    SELECT 'wallets', s.wallet_id, t.wallet_id, s IS DISTINCT FROM t
    FROM (
        SELECT * EXCLUDE (received_at)
        FROM (FROM src_wallets UNION ALL BY NAME FROM wallet_feed)
        QUALIFY row_number() OVER (
            PARTITION BY wallet_id ORDER BY updated_at DESC NULLS LAST, received_at DESC NULLS LAST
        ) = 1
    ) s
    FULL JOIN src_wallets t ON s.wallet_id = t.wallet_id
    UNION ALL
    SELECT 'merchants', s.merchant_id, t.merchant_id, s IS DISTINCT FROM t
    FROM (
        SELECT DISTINCT * EXCLUDE (received_at)
        FROM merchant_feed
        WHERE received_at = (SELECT max(received_at) FROM merchant_feed)
    ) s
    FULL JOIN src_merchants t ON s.merchant_id = t.merchant_id
    UNION ALL
    SELECT 'transactions', s.transaction_id, t.transaction_id, s IS DISTINCT FROM t
    FROM (
        SELECT * EXCLUDE (received_at)
        FROM (FROM src_transactions UNION ALL BY NAME FROM transaction_feed)
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST,
                     received_at DESC NULLS LAST
        ) = 1
    ) s
    FULL JOIN src_transactions t ON s.transaction_id = t.transaction_id
    UNION ALL
    SELECT 'alerts', s.alert_id, t.alert_id, s IS DISTINCT FROM t
    FROM (
        SELECT * EXCLUDE (received_at)
        FROM (FROM src_alerts UNION ALL BY NAME FROM alert_feed)
        QUALIFY row_number() OVER (
            PARTITION BY alert_id ORDER BY received_at DESC NULLS LAST
        ) = 1
    ) s
    FULL JOIN src_alerts t ON s.alert_id = t.alert_id
)
SELECT table_name,
       count(source_id) AS source_rows,
       count(target_id) AS target_rows,
       count(source_id) FILTER (target_id IS NULL) AS missing_keys,
       count(target_id) FILTER (source_id IS NULL) AS extra_keys,
       count(*) FILTER (source_id = target_id AND differs) AS changed_keys
FROM (VALUES ('users'), ('wallets'), ('merchants'), ('transactions'), ('alerts')) names(table_name)
LEFT JOIN pairs USING (table_name)
GROUP BY 1
