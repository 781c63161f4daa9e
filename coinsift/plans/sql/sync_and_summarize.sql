-- The summary of the accepted transactions before and after the feed.
WITH accepted AS (
    FROM (FROM src_transactions UNION ALL BY NAME FROM transaction_feed)
    WHERE (
        created_at IS NULL OR updated_at IS NULL
        OR least(transaction_id, user_id, from_wallet_id, to_wallet_id, block_number) < 0
        OR confirmations NOT BETWEEN 0 AND 65535 OR strlen(country_code) > 2
        OR ip_address <> ''
           AND NOT regexp_full_match(ip_address || '.', '((25[0-5]|(2[0-4]|1\d|[1-9]|)\d)\.){4}')
    ) IS NOT TRUE
), current_versions AS (
    FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY date_trunc('millisecond', updated_at::TIMESTAMP) DESC NULLS LAST,
                 received_at DESC NULLS LAST
    ) = 1
)
SELECT 'initial' AS stage,
       count(*) AS total_tx,
       count(DISTINCT coalesce(user_id, 0)) AS unique_users,
       coalesce(sum(usd_amount), 0)::DECIMAL(28, 2) AS total_volume,
       round_even((sum(coalesce(usd_amount, 0)) * 100)::DOUBLE / count(*), 0) / 100 AS avg_amount,
       count(*) FILTER (is_flagged) AS flagged_tx,
       round_even(sum(coalesce(risk_score, 0)::DOUBLE::FLOAT) * 100 / count(*), 0) / 100 AS avg_risk
FROM accepted
WHERE received_at IS NULL
UNION ALL
SELECT 'current' AS stage,
       count(*) AS total_tx,
       count(DISTINCT coalesce(user_id, 0)) AS unique_users,
       coalesce(sum(usd_amount), 0)::DECIMAL(28, 2) AS total_volume,
       round_even((sum(coalesce(usd_amount, 0)) * 100)::DOUBLE / count(*), 0) / 100 AS avg_amount,
       count(*) FILTER (is_flagged) AS flagged_tx,
       round_even(sum(coalesce(risk_score, 0)::DOUBLE::FLOAT) * 100 / count(*), 0) / 100 AS avg_risk
FROM current_versions
