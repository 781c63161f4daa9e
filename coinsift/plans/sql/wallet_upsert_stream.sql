-- The current version of each wallet, uncleaned.
SELECT wallet_id, user_id, currency, balance, is_active,
       date_trunc('millisecond', updated_at::TIMESTAMP) AS updated_at,
       received_at::TIMESTAMP AS received_at
FROM (FROM src_wallets UNION ALL BY NAME FROM wallet_feed)
QUALIFY row_number() OVER (
    PARTITION BY wallet_id
    ORDER BY date_trunc('millisecond', updated_at::TIMESTAMP) DESC NULLS LAST,
             received_at DESC NULLS LAST
) = 1
