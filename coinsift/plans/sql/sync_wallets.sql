-- The current accepted version of each of the wallets, cleaned.
SELECT wallet_id,
       user_id,
       wallet_address,
       coalesce(nullif(wallet_type, ''), 'hot') AS wallet_type,
       coalesce(nullif(currency, ''), 'BTC') AS currency,
       coalesce(balance, 0)::DECIMAL(20, 8) AS balance,
       if(is_active, 1, 0) AS is_active,
       date_trunc('millisecond', created_at::TIMESTAMP) AS created_at,
       date_trunc('millisecond', updated_at::TIMESTAMP) AS updated_at
FROM (FROM src_wallets UNION ALL BY NAME FROM wallet_feed)
WHERE (
    user_id IS NULL OR created_at IS NULL OR updated_at IS NULL OR least(wallet_id, user_id) < 0
) IS NOT TRUE
QUALIFY row_number() OVER (
    PARTITION BY wallet_id
    ORDER BY date_trunc('millisecond', updated_at::TIMESTAMP) DESC NULLS LAST,
             received_at DESC NULLS LAST
) = 1
