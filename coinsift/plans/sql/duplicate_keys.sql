-- Ids in several rows, and unique values that several ids claim.
WITH claims(table_name, id, column_name, key_value) AS (
    SELECT 'users', user_id,
           unnest(['user_id', 'username', 'email']),
           unnest([user_id::VARCHAR, username, email])
    FROM (FROM src_users UNION ALL BY NAME FROM user_feed)
    UNION ALL
    SELECT 'wallets', wallet_id,
           unnest(['wallet_id', 'wallet_address']),
           unnest([wallet_id::VARCHAR, wallet_address])
    FROM (FROM src_wallets UNION ALL BY NAME FROM wallet_feed)
    UNION ALL
    SELECT 'transactions', transaction_id,
           unnest(['transaction_id', 'transaction_hash']),
           unnest([transaction_id::VARCHAR, transaction_hash])
    FROM (FROM src_transactions UNION ALL BY NAME FROM transaction_feed)
)
SELECT table_name, column_name, key_value, count(*) AS row_count, count(DISTINCT id) AS id_count
FROM claims
GROUP BY 1, 2, 3
HAVING if(ends_with(column_name, '_id'), row_count, id_count) > 1
