-- Every transaction after the acceptable update requests.
WITH requests AS (
    SELECT log_id, record_id, try_cast(new_values AS JSON) AS body
    FROM audit_log
    WHERE action = 'update' AND table_name = 'transactions'
), typed AS (
    SELECT *,
           if(json_type(body, '$.status') = 'VARCHAR', body ->> '$.status', NULL)
               AS status,
           try_cast((body -> '$.risk_score')::VARCHAR AS DECIMAL(5, 2)) AS risk_score,
           if(json_type(body, '$.is_flagged') = 'BOOLEAN', (body ->> '$.is_flagged') = 'true', NULL)
               AS is_flagged,
           if(json_type(body, '$.flag_reason') = 'VARCHAR', body ->> '$.flag_reason', NULL)
               AS flag_reason
    FROM requests
), patches AS (
    SELECT record_id,
           count(*) AS applied,
           list(status ORDER BY log_id) FILTER (json_exists(body, '$.status')) AS status,
           list(risk_score ORDER BY log_id) FILTER (json_exists(body, '$.risk_score'))
               AS risk_score,
           list(is_flagged ORDER BY log_id) FILTER (json_exists(body, '$.is_flagged'))
               AS is_flagged,
           list(flag_reason ORDER BY log_id) FILTER (json_exists(body, '$.flag_reason'))
               AS flag_reason
    FROM typed
    WHERE json_type(body) = 'OBJECT'
      AND (status IS NOT NULL OR (body ->> '$.status') IS NULL)
      AND (risk_score IS NOT NULL OR (body ->> '$.risk_score') IS NULL)
      AND (is_flagged IS NOT NULL OR (body ->> '$.is_flagged') IS NULL)
      AND (flag_reason IS NOT NULL OR (body ->> '$.flag_reason') IS NULL)
    GROUP BY 1
)
SELECT transaction_id,
       if(len(p.status) > 0, p.status[-1], t.status) AS status,
       if(len(p.risk_score) > 0, p.risk_score[-1], t.risk_score) AS risk_score,
       if(len(p.is_flagged) > 0, p.is_flagged[-1], t.is_flagged) AS is_flagged,
       if(len(p.flag_reason) > 0, p.flag_reason[-1], t.flag_reason) AS flag_reason,
       if(applied > 0, TIMESTAMP '2025-04-08', updated_at::TIMESTAMP) AS updated_at,
       coalesce(applied, 0) AS updates_applied
FROM src_transactions t
LEFT JOIN patches p ON record_id = transaction_id
