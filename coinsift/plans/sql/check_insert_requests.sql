-- The verdict on each insert request.
WITH requests AS (
    SELECT log_id, record_id, try_cast(new_values AS JSON) AS body
    FROM audit_log
    WHERE action = 'insert' AND table_name = 'transactions'
), typed AS (
    SELECT *,
           if(json_type(body, '$.transaction_hash') = 'VARCHAR',
              body ->> '$.transaction_hash', NULL)
               AS transaction_hash,
           try_cast((body -> '$.amount')::VARCHAR AS DECIMAL(20, 8)) AS amount,
           if(json_type(body, '$.currency') = 'VARCHAR', body ->> '$.currency', NULL)
               AS currency,
           if(json_type(body, '$.transaction_type') = 'VARCHAR',
              body ->> '$.transaction_type', NULL)
               AS transaction_type,
           try_cast((body -> '$.risk_score')::VARCHAR AS DECIMAL(5, 2)) AS risk_score,
           try_cast((body -> '$.user_id')::VARCHAR AS BIGINT) AS user_id,
           try_cast((body -> '$.from_wallet_id')::VARCHAR AS BIGINT) AS from_wallet_id
    FROM requests
), vetted AS (
    SELECT log_id, transaction_hash, CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN (body ->> '$.transaction_hash') IS NULL
          OR (body ->> '$.amount') IS NULL
          OR (body ->> '$.currency') IS NULL
          OR (body ->> '$.transaction_type') IS NULL THEN 'missing'
        WHEN transaction_hash IS NULL
          OR amount IS NULL
          OR currency IS NULL
          OR transaction_type IS NULL
          OR NOT (risk_score IS NOT NULL OR (body ->> '$.risk_score') IS NULL)
          OR NOT (user_id IS NOT NULL OR (body ->> '$.user_id') IS NULL)
          OR NOT (from_wallet_id IS NOT NULL OR (body ->> '$.from_wallet_id') IS NULL)
          OR length(transaction_hash) > 100
          OR length(currency) > 10
          OR length(transaction_type) > 20 THEN 'domain'
        WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM src_users)
          OR from_wallet_id IS NOT NULL
             AND from_wallet_id NOT IN (SELECT wallet_id FROM src_wallets)
            THEN 'orphan'
        WHEN transaction_hash IN (SELECT transaction_hash FROM src_transactions) THEN 'duplicate'
    END AS fault
    FROM typed
)
SELECT log_id,
       coalesce(fault, if(log_id = min(log_id) OVER rivals, 'ok', 'duplicate')) AS verdict
FROM vetted
WINDOW rivals AS (PARTITION BY transaction_hash, fault)
