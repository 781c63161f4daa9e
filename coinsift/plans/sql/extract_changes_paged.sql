-- The changes after a cursor, in pages of 1,000.
WITH changes AS (
    SELECT transaction_id,
           updated_at::TIMESTAMP AS updated_at,
           row_number() OVER (ORDER BY updated_at, transaction_id) AS place
    FROM src_transactions
    WHERE updated_at::TIMESTAMP > TIMESTAMP '2025-02-10 03:00:00'
       OR updated_at::TIMESTAMP = TIMESTAMP '2025-02-10 03:00:00' AND transaction_id > 200
)
SELECT transaction_id,
       updated_at,
       (place + 999) // 1000 AS page_no,
       place = max(place) OVER (PARTITION BY (place + 999) // 1000) AS is_cursor
FROM changes
