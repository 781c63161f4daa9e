-- Each wallet's connected network, by listing every lower wallet that it can reach.
WITH RECURSIVE edges AS (
    SELECT from_wallet_id AS sender, to_wallet_id AS receiver, is_flagged
    FROM src_transactions
    WHERE from_wallet_id <> 0 AND to_wallet_id <> 0
), links(wallet_id, neighbour) AS (
    SELECT sender, receiver FROM edges UNION SELECT receiver, sender FROM edges
), reach(wallet_id, origin) AS (
    SELECT wallet_id, wallet_id FROM links
    UNION
    SELECT neighbour, origin FROM reach JOIN links USING (wallet_id) WHERE origin < neighbour
), members AS (
    SELECT wallet_id, min(origin) AS component_id FROM reach GROUP BY 1
), flags AS (
    SELECT component_id, count(*) FILTER (is_flagged) AS flagged_edges
    FROM edges
    JOIN members ON wallet_id = sender
    GROUP BY 1
)
SELECT wallet_id,
       component_id,
       count(*) OVER (PARTITION BY component_id) AS component_size,
       flagged_edges
FROM members
JOIN flags USING (component_id)
