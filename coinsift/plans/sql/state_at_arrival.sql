-- Each new transaction as first received, with the sender and wallet versions received by then.
WITH arrivals AS (
    SELECT DISTINCT ON (transaction_id) *
    FROM transaction_feed ANTI JOIN src_transactions USING (transaction_id)
    ORDER BY received_at
), finals AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, is_flagged
    FROM transaction_feed
    ORDER BY date_trunc('millisecond', updated_at::TIMESTAMP) DESC, received_at DESC
), senders AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, u.kyc_level, u.risk_score
    FROM arrivals a JOIN (FROM src_users UNION ALL BY NAME FROM user_feed) u USING (user_id)
    WHERE u.received_at IS NULL OR u.received_at <= a.received_at
    ORDER BY date_trunc('millisecond', u.updated_at::TIMESTAMP) DESC NULLS LAST,
             u.received_at DESC NULLS LAST
), wallets AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, w.user_id, w.balance
    FROM arrivals a
    JOIN (FROM src_wallets UNION ALL BY NAME FROM wallet_feed) w ON wallet_id = from_wallet_id
    WHERE w.received_at IS NULL OR w.received_at <= a.received_at
    ORDER BY date_trunc('millisecond', w.updated_at::TIMESTAMP) DESC NULLS LAST,
             w.received_at DESC NULLS LAST
)
SELECT transaction_id,
       a.received_at::TIMESTAMP AS arrived_at,
       a.user_id,
       a.from_wallet_id,
       a.usd_amount,
       senders.kyc_level,
       senders.risk_score AS user_risk_score,
       wallets.user_id AS wallet_owner_id,
       wallets.balance AS wallet_balance,
       (a.is_flagged IS TRUE)::INTEGER AS flagged_at_arrival,
       (finals.is_flagged IS TRUE)::INTEGER AS flagged_finally
FROM arrivals a
JOIN finals USING (transaction_id)
LEFT JOIN senders USING (transaction_id)
LEFT JOIN wallets USING (transaction_id)
