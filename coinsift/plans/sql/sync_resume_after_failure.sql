-- The accepted and rejected versions of the transaction feed, per week of arrival.
WITH versions AS (
    SELECT DISTINCT *, (
        created_at IS NULL OR updated_at IS NULL
        OR least(transaction_id, user_id, from_wallet_id, to_wallet_id, block_number) < 0
        OR confirmations NOT BETWEEN 0 AND 65535 OR strlen(country_code) > 2
        OR ip_address <> ''
           AND NOT regexp_full_match(ip_address || '.', '((25[0-5]|(2[0-4]|1\d|[1-9]|)\d)\.){4}')
    ) IS TRUE AS rejected
    FROM transaction_feed
)
SELECT date_trunc('week', received_at::TIMESTAMP)::DATE AS week_start,
       count(*) FILTER (NOT rejected) AS stored_rows,
       count(DISTINCT transaction_id) FILTER (NOT rejected) AS stored_keys,
       coalesce(sum(usd_amount) FILTER (NOT rejected), 0)::DECIMAL(28, 2) AS stored_usd,
       count(*) FILTER (rejected) AS rejected_rows
FROM versions
GROUP BY 1
