-- The wallets that receive tainted moves, by following every chain move by move.
WITH RECURSIVE moves AS (
    SELECT transaction_id, from_wallet_id, to_wallet_id,
           date_trunc('millisecond', created_at::TIMESTAMP) AS made,
           coalesce(is_flagged, false) AS flagged
    FROM src_transactions
    WHERE from_wallet_id <> 0 AND to_wallet_id <> 0
      AND created_at IS NOT NULL AND status IS DISTINCT FROM 'failed'
), tainted AS (
    FROM moves WHERE flagged
    UNION
    SELECT moves.*
    FROM tainted
    JOIN moves ON moves.from_wallet_id = tainted.to_wallet_id AND moves.made >= tainted.made
)
SELECT to_wallet_id AS wallet_id,
       min(made) AS reached_at,
       count(*) AS tainted_moves,
       bool_or(flagged) AS is_direct
FROM tainted
GROUP BY 1
