-- Each wallet's transactions and distinct counterparties, out and in.
WITH outgoing AS (
    SELECT from_wallet_id AS wallet_id,
           count(*) AS out_tx,
           count(DISTINCT coalesce('w' || nullif(to_wallet_id, 0), 'a' || nullif(to_address, '')))
               AS out_degree
    FROM src_transactions
    WHERE from_wallet_id <> 0
    GROUP BY 1
), incoming AS (
    SELECT to_wallet_id AS wallet_id,
           count(*) AS in_tx,
           count(DISTINCT nullif(from_wallet_id, 0)) AS in_degree
    FROM src_transactions
    WHERE to_wallet_id <> 0
    GROUP BY 1
)
SELECT wallet_id,
       coalesce(out_tx, 0) AS out_tx,
       coalesce(in_tx, 0) AS in_tx,
       coalesce(out_degree, 0) AS out_degree,
       coalesce(in_degree, 0) AS in_degree
FROM outgoing
FULL JOIN incoming USING (wallet_id)
