-- The rows that the acceptable insert requests become.
WITH requests AS (
    SELECT log_id, record_id, try_cast(new_values AS JSON) AS body
    FROM audit_log
    WHERE action = 'insert' AND table_name = 'transactions'
), typed AS (
    SELECT *,
           if(json_type(body, '$.transaction_hash') = 'VARCHAR',
              body ->> '$.transaction_hash', NULL)
               AS transaction_hash,
           try_cast((body -> '$.user_id')::VARCHAR AS BIGINT) AS user_id,
           try_cast((body -> '$.from_wallet_id')::VARCHAR AS BIGINT) AS from_wallet_id,
           try_cast((body -> '$.amount')::VARCHAR AS DECIMAL(20, 8)) AS amount,
           if(json_type(body, '$.currency') = 'VARCHAR', body ->> '$.currency', NULL)
               AS currency,
           try_cast((body -> '$.usd_amount')::VARCHAR AS DECIMAL(18, 2)) AS usd_amount,
           if(json_type(body, '$.transaction_type') = 'VARCHAR',
              body ->> '$.transaction_type', NULL)
               AS transaction_type,
           if(json_type(body, '$.status') = 'VARCHAR', body ->> '$.status', NULL)
               AS status,
           try_cast((body -> '$.fee')::VARCHAR AS DECIMAL(20, 8)) AS fee,
           try_cast((body -> '$.confirmations')::VARCHAR AS INT) AS confirmations,
           try_cast((body -> '$.risk_score')::VARCHAR AS DECIMAL(5, 2)) AS risk_score,
           if(json_type(body, '$.flag_reason') = 'VARCHAR', body ->> '$.flag_reason', NULL)
               AS flag_reason,
           if(json_type(body, '$.is_flagged') = 'BOOLEAN', (body ->> '$.is_flagged') = 'true', NULL)
               AS is_flagged
    FROM requests
)
SELECT log_id,
       (SELECT coalesce(max(transaction_id), 0) FROM src_transactions)
           + row_number() OVER (ORDER BY log_id) AS transaction_id,
       transaction_hash,
       user_id,
       from_wallet_id,
       amount,
       currency,
       usd_amount,
       transaction_type,
       if(json_exists(body, '$.status'), status, 'pending')::VARCHAR AS status,
       if(json_exists(body, '$.fee'), fee, 0)::DECIMAL(20, 8) AS fee,
       if(json_exists(body, '$.confirmations'), confirmations, 0)::INT AS confirmations,
       if(json_exists(body, '$.risk_score'), risk_score, 0)::DECIMAL(5, 2) AS risk_score,
       flag_reason,
       if(json_exists(body, '$.is_flagged'), is_flagged, false)::BOOLEAN AS is_flagged,
       TIMESTAMP '2025-04-08' AS created_at,
       TIMESTAMP '2025-04-08' AS updated_at
FROM typed
WHERE transaction_hash IS NOT NULL
  AND amount IS NOT NULL
  AND currency IS NOT NULL
  AND transaction_type IS NOT NULL
  AND (user_id IS NOT NULL OR (body ->> '$.user_id') IS NULL)
  AND (from_wallet_id IS NOT NULL OR (body ->> '$.from_wallet_id') IS NULL)
  AND (usd_amount IS NOT NULL OR (body ->> '$.usd_amount') IS NULL)
  AND (status IS NOT NULL OR (body ->> '$.status') IS NULL)
  AND (fee IS NOT NULL OR (body ->> '$.fee') IS NULL)
  AND (confirmations IS NOT NULL OR (body ->> '$.confirmations') IS NULL)
  AND (risk_score IS NOT NULL OR (body ->> '$.risk_score') IS NULL)
  AND (flag_reason IS NOT NULL OR (body ->> '$.flag_reason') IS NULL)
  AND (is_flagged IS NOT NULL OR (body ->> '$.is_flagged') IS NULL)
