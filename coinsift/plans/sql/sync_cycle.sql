-- What two sync cycles, divided at 1 April 2025, do to each table.
WITH offered(table_name, id, received_at, changed, rejected) AS (
    SELECT 'users', user_id, received_at, updated_at, (
        user_id < 0 OR registration_date IS NULL OR created_at IS NULL OR updated_at IS NULL
        OR strlen(country_code) > 2
    ) IS TRUE
    FROM (FROM src_users UNION ALL BY NAME FROM user_feed)
    UNION
    SELECT 'wallets', wallet_id, received_at, updated_at, (
        user_id IS NULL OR created_at IS NULL OR updated_at IS NULL OR least(wallet_id, user_id) < 0
    ) IS TRUE
    FROM (FROM src_wallets UNION ALL BY NAME FROM wallet_feed)
    UNION
    SELECT 'merchants', merchant_id, received_at, NULL, (
        merchant_id < 0 OR created_at IS NULL OR strlen(country_code) > 2
    ) IS TRUE
    FROM (FROM src_merchants UNION ALL BY NAME FROM merchant_feed)
    UNION
    SELECT 'transactions', transaction_id, received_at, updated_at, (
        created_at IS NULL OR updated_at IS NULL
        OR least(transaction_id, user_id, from_wallet_id, to_wallet_id, block_number) < 0
        OR confirmations NOT BETWEEN 0 AND 65535 OR strlen(country_code) > 2
        OR ip_address <> ''
           AND NOT regexp_full_match(ip_address || '.', '((25[0-5]|(2[0-4]|1\d|[1-9]|)\d)\.){4}')
    ) IS TRUE
    FROM (FROM src_transactions UNION ALL BY NAME FROM transaction_feed)
    UNION
    SELECT 'alerts', alert_id, received_at, created_at, (
        transaction_id IS NULL OR user_id IS NULL OR created_at IS NULL
        OR least(alert_id, transaction_id, user_id, assigned_to) < 0
    ) IS TRUE
    FROM (FROM src_alerts UNION ALL BY NAME FROM alert_feed)
), taken AS (
    SELECT *, coalesce(1 + (received_at::DATE >= DATE '2025-04-01')::INT, 0) AS taken_in
    FROM offered
), cycles AS (
    SELECT unnest([1, 2]) AS cycle_no, table_name
    FROM (VALUES ('users'), ('wallets'), ('merchants'), ('transactions'), ('alerts'))
        names(table_name)
)
SELECT cycle_no,
       cycles.table_name,
       count(*) FILTER (taken_in = cycle_no) AS fetched_rows,
       count(*) FILTER (taken_in = cycle_no AND rejected) AS rejected_rows,
       count(DISTINCT id) FILTER (NOT rejected)
           - count(DISTINCT id) FILTER (NOT rejected AND taken_in < cycle_no) AS new_keys,
       count(DISTINCT id) FILTER (NOT rejected) AS target_keys,
       max(changed)::TIMESTAMP AS cursor_at
FROM cycles
LEFT JOIN taken ON taken.table_name = cycles.table_name AND taken_in <= cycle_no
GROUP BY 1, 2
