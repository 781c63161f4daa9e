-- Five families of features and three labels per transaction.
WITH dated AS (
    SELECT transaction_id, user_id, date_trunc('millisecond', created_at::TIMESTAMP) AS created_at
    FROM src_transactions
    WHERE user_id <> 0 AND created_at IS NOT NULL
), pace AS (
    SELECT transaction_id,
           count(*) OVER (PARTITION BY user_id, created_at::DATE) AS tx_per_day,
           count(*) OVER (PARTITION BY user_id ORDER BY created_at
                          RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS tx_in_window,
           date_diff('second', lag(created_at) OVER in_order, created_at) AS seconds_since_last
    FROM dated
    WINDOW in_order AS (PARTITION BY user_id ORDER BY created_at, transaction_id)
), scores AS (
    SELECT *,
           usd_amount / nullif(avg(usd_amount) OVER own, 0) AS amount_ratio,
           (usd_amount - avg(usd_amount) OVER own) / nullif(stddev_pop(usd_amount) OVER own, 0)
               AS amount_z
    FROM (SELECT transaction_id, user_id, coalesce(usd_amount, 0)::DECIMAL(18, 2) AS usd_amount
          FROM src_transactions)
    WHERE user_id <> 0
    WINDOW own AS (PARTITION BY user_id)
), outgoing AS (
    SELECT from_wallet_id AS wallet_id,
           count(*) AS out_tx,
           count(DISTINCT coalesce('w' || nullif(to_wallet_id, 0), 'a' || nullif(to_address, '')))
               AS out_degree
    FROM src_transactions
    WHERE from_wallet_id <> 0
    GROUP BY 1
), incoming AS (
    SELECT to_wallet_id AS wallet_id,
           count(*) AS in_tx,
           count(DISTINCT nullif(from_wallet_id, 0)) AS in_degree
    FROM src_transactions
    WHERE to_wallet_id <> 0
    GROUP BY 1
)
SELECT transaction_id,
       coalesce(t.user_id, 0) AS user_id,
       coalesce(t.usd_amount, 0)::DECIMAL(18, 2) AS usd_amount,
       amount_ratio, amount_z, tx_per_day, tx_in_window, seconds_since_last,
       avg(coalesce(risk_score, 0)) OVER (PARTITION BY coalesce(nullif(country_code, ''), 'XX'))
           AS country_risk,
       out_degree,
       if(from_wallet_id <> 0, coalesce(in_degree, 0), NULL) AS in_degree,
       if(is_flagged, 1, 0) AS is_flagged,
       coalesce(risk_score, 0)::DOUBLE::FLOAT AS risk_score,
       coalesce(flag_reason, '') AS flag_reason
FROM src_transactions t
LEFT JOIN pace USING (transaction_id)
LEFT JOIN scores USING (transaction_id)
LEFT JOIN outgoing ON outgoing.wallet_id = from_wallet_id
LEFT JOIN incoming ON incoming.wallet_id = from_wallet_id
