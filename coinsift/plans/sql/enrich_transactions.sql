-- Every transaction with its sender's and source wallet's details.
WITH senders AS (
    SELECT user_id,
           coalesce(nullif(country_code, ''), 'XX') AS user_country,
           coalesce(nullif(kyc_level, ''), 'basic') AS kyc_level,
           coalesce(risk_score, 0)::DOUBLE::FLOAT AS user_risk_score
    FROM src_users
), source_wallets AS (
    SELECT wallet_id,
           coalesce(nullif(wallet_type, ''), 'hot') AS wallet_type,
           coalesce(nullif(currency, ''), 'BTC') AS wallet_currency
    FROM src_wallets
)
SELECT transaction_id,
       coalesce(t.user_id, 0) AS user_id,
       coalesce(from_wallet_id, 0) AS from_wallet_id,
       coalesce(usd_amount, 0)::DECIMAL(18, 2) AS usd_amount,
       user_country, kyc_level, user_risk_score, wallet_type, wallet_currency
FROM src_transactions t
LEFT JOIN senders s ON s.user_id = nullif(t.user_id, 0)
LEFT JOIN source_wallets ON wallet_id = nullif(from_wallet_id, 0)
