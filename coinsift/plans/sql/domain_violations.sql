-- Every transaction value that its column's type cannot hold.
SELECT transaction_id, 'transaction_id' AS column_name, 'negative' AS violation,
       transaction_id::VARCHAR AS bad_value
FROM src_transactions WHERE transaction_id < 0
UNION ALL
SELECT transaction_id, 'user_id', 'negative', user_id::VARCHAR
FROM src_transactions WHERE user_id < 0
UNION ALL
SELECT transaction_id, 'from_wallet_id', 'negative', from_wallet_id::VARCHAR
FROM src_transactions WHERE from_wallet_id < 0
UNION ALL
SELECT transaction_id, 'to_wallet_id', 'negative', to_wallet_id::VARCHAR
FROM src_transactions WHERE to_wallet_id < 0
UNION ALL
SELECT transaction_id, 'block_number', 'negative', block_number::VARCHAR
FROM src_transactions WHERE block_number < 0
UNION ALL
SELECT transaction_id, 'confirmations', 'range', confirmations::VARCHAR
FROM src_transactions WHERE confirmations NOT BETWEEN 0 AND 65535
UNION ALL
SELECT transaction_id, 'ip_address', 'ipv4', ip_address::VARCHAR
FROM src_transactions WHERE ip_address <> ''
  AND NOT regexp_full_match(ip_address || '.', '((25[0-5]|(2[0-4]|1\d|[1-9]|)\d)\.){4}')
UNION ALL
SELECT transaction_id, 'country_code', 'length', country_code::VARCHAR
FROM src_transactions WHERE strlen(country_code) > 2
UNION ALL
SELECT transaction_id, 'currency', 'length', currency::VARCHAR
FROM src_transactions WHERE length(currency) > 10
UNION ALL
SELECT transaction_id, 'transaction_type', 'length', transaction_type::VARCHAR
FROM src_transactions WHERE length(transaction_type) > 20
UNION ALL
SELECT transaction_id, 'status', 'length', status::VARCHAR
FROM src_transactions WHERE length(status) > 20
UNION ALL
SELECT transaction_id, 'network', 'length', network::VARCHAR
FROM src_transactions WHERE length(network) > 20
UNION ALL
SELECT transaction_id, 'transaction_hash', 'length', transaction_hash::VARCHAR
FROM src_transactions WHERE length(transaction_hash) > 100
UNION ALL
SELECT transaction_id, 'to_address', 'length', to_address::VARCHAR
FROM src_transactions WHERE length(to_address) > 100
UNION ALL
SELECT transaction_id, 'device_id', 'length', device_id::VARCHAR
FROM src_transactions WHERE length(device_id) > 100
