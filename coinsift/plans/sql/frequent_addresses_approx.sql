-- The addresses that receive at least 0.2% of the transactions with an address.
SELECT to_address, count(*) AS tx_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM src_transactions
WHERE to_address <> ''
GROUP BY 1
QUALIFY tx_estimate * 500 >= total_rows
