-- The current accepted version of each of the transactions, cleaned.
SELECT transaction_id,
       transaction_hash,
       coalesce(user_id, 0) AS user_id,
       coalesce(from_wallet_id, 0) AS from_wallet_id,
       coalesce(to_wallet_id, 0) AS to_wallet_id,
       coalesce(to_address, '') AS to_address,
       amount,
       coalesce(nullif(currency, ''), 'BTC') AS currency,
       coalesce(usd_amount, 0)::DECIMAL(18, 2) AS usd_amount,
       coalesce(fee, 0)::DECIMAL(20, 8) AS fee,
       coalesce(nullif(transaction_type, ''), 'unknown') AS transaction_type,
       coalesce(nullif(status, ''), 'pending') AS status,
       coalesce(nullif(network, ''), 'unknown') AS network,
       coalesce(confirmations, 0) AS confirmations,
       block_number,
       coalesce(risk_score, 0)::DOUBLE::FLOAT AS risk_score,
       if(is_flagged, 1, 0) AS is_flagged,
       coalesce(flag_reason, '') AS flag_reason,
       coalesce(nullif(ip_address, ''), '0.0.0.0') AS ip_address,
       coalesce(device_id, '') AS device_id,
       coalesce(nullif(country_code, ''), 'XX') AS country_code,
       date_trunc('millisecond', created_at::TIMESTAMP) AS created_at,
       date_trunc('millisecond', completed_at::TIMESTAMP) AS completed_at,
       date_trunc('millisecond', updated_at::TIMESTAMP) AS updated_at
FROM (FROM src_transactions UNION ALL BY NAME FROM transaction_feed)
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
