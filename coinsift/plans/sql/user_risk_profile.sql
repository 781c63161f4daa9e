-- One sheet per user from wallets, transactions, alerts and risky payments.
WITH risky AS (
    SELECT transaction_id
    FROM merchant_transactions
    JOIN src_merchants USING (merchant_id)
    WHERE risk_level IN ('high', 'critical')
), spending AS (
    SELECT nullif(user_id, 0) AS user_id,
           count(*) AS tx_count,
           sum(usd_amount) AS volume,
           count(*) FILTER (is_flagged) AS flagged,
           sum(usd_amount) FILTER (transaction_id IN (FROM risky)) AS risky_volume,
           max(date_trunc('millisecond', created_at::TIMESTAMP)) AS last_tx_at
    FROM src_transactions
    GROUP BY 1
), countries AS (
    SELECT user_id, coalesce(nullif(country_code, ''), 'XX') AS usual_country, count(*) AS uses
    FROM src_transactions
    WHERE user_id <> 0
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY uses DESC, usual_country) = 1
)
SELECT user_id,
       (SELECT count(*) FROM src_wallets w WHERE w.user_id = nullif(u.user_id, 0)) AS wallet_count,
       coalesce(tx_count, 0) AS tx_count,
       coalesce(volume, 0)::DECIMAL(28, 2) AS total_volume,
       coalesce(flagged, 0) AS flagged_count,
       coalesce(risky_volume, 0)::DECIMAL(28, 2) AS risky_merchant_volume,
       (SELECT count(*) FROM src_alerts a
        WHERE a.user_id = nullif(u.user_id, 0)
          AND coalesce(status, '') IN ('', 'open', 'investigating')) AS open_alerts,
       usual_country,
       last_tx_at
FROM src_users u
LEFT JOIN spending USING (user_id)
LEFT JOIN countries USING (user_id)
