-- The current accepted versions in the five feeds, counted by state.
WITH states(table_name, state) AS (
    SELECT 'users', coalesce(nullif(kyc_level, ''), 'basic')
    FROM user_feed
    WHERE (
        user_id < 0 OR registration_date IS NULL OR created_at IS NULL OR updated_at IS NULL
        OR strlen(country_code) > 2
    ) IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY date_trunc('millisecond', updated_at::TIMESTAMP) DESC NULLS LAST,
                 received_at DESC NULLS LAST
    ) = 1
    UNION ALL
    SELECT 'wallets', coalesce(nullif(wallet_type, ''), 'hot')
    FROM wallet_feed
    WHERE (
        user_id IS NULL OR created_at IS NULL OR updated_at IS NULL OR least(wallet_id, user_id) < 0
    ) IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY wallet_id
        ORDER BY date_trunc('millisecond', updated_at::TIMESTAMP) DESC NULLS LAST,
                 received_at DESC NULLS LAST
    ) = 1
    UNION ALL
    SELECT 'merchants', coalesce(nullif(risk_level, ''), 'low')
    FROM merchant_feed
    WHERE (
        merchant_id < 0 OR created_at IS NULL OR strlen(country_code) > 2
    ) IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY merchant_id
        ORDER BY date_trunc('millisecond', created_at::TIMESTAMP) DESC NULLS LAST,
                 received_at DESC NULLS LAST
    ) = 1
    UNION ALL
    SELECT 'transactions', coalesce(nullif(status, ''), 'pending')
    FROM transaction_feed
    WHERE (
        created_at IS NULL OR updated_at IS NULL
        OR least(transaction_id, user_id, from_wallet_id, to_wallet_id, block_number) < 0
        OR confirmations NOT BETWEEN 0 AND 65535 OR strlen(country_code) > 2
        OR ip_address <> ''
           AND NOT regexp_full_match(ip_address || '.', '((25[0-5]|(2[0-4]|1\d|[1-9]|)\d)\.){4}')
    ) IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY date_trunc('millisecond', updated_at::TIMESTAMP) DESC NULLS LAST,
                 received_at DESC NULLS LAST
    ) = 1
    UNION ALL
    SELECT 'alerts', coalesce(nullif(status, ''), 'open')
    FROM alert_feed
    WHERE (
        transaction_id IS NULL OR user_id IS NULL OR created_at IS NULL
        OR least(alert_id, transaction_id, user_id, assigned_to) < 0
    ) IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY alert_id
        ORDER BY received_at DESC NULLS LAST
    ) = 1
)
SELECT table_name, state, count(*) AS row_count FROM states GROUP BY 1, 2
