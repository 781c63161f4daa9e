-- Volume, flags and alerts per identity level and wallet type.
SELECT if(u.user_id IS NULL, 'unmatched', coalesce(nullif(kyc_level, ''), 'basic')) AS kyc_level,
       if(wallet_id IS NULL, 'unmatched', coalesce(nullif(wallet_type, ''), 'hot')) AS wallet_type,
       count(*) AS tx_count,
       count(DISTINCT nullif(t.user_id, 0)) AS user_count,
       coalesce(sum(usd_amount), 0)::DECIMAL(28, 2) AS total_volume,
       count(*) FILTER (is_flagged) AS flagged_count,
       count(*) FILTER (transaction_id IN (SELECT transaction_id FROM src_alerts)) AS alerted_count,
       avg(coalesce(t.risk_score, 0)) AS avg_risk
FROM src_transactions t
LEFT JOIN src_users u ON u.user_id = nullif(t.user_id, 0)
LEFT JOIN src_wallets ON wallet_id = nullif(from_wallet_id, 0)
GROUP BY 1, 2
