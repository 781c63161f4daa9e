-- What becomes of each account that is to be closed, and how many wallets go with it.
WITH needed AS (
    SELECT user_id FROM src_transactions
    UNION SELECT user_id FROM src_alerts
    UNION SELECT w.user_id FROM src_wallets w JOIN src_transactions ON from_wallet_id = wallet_id
), asked AS (
    SELECT user_id, count(DISTINCT wallet_id) AS wallets
    FROM audit_log LEFT JOIN src_wallets USING (user_id)
    WHERE action = 'close_account' AND user_id IS NOT NULL
    GROUP BY user_id
), decided AS (
    SELECT *,
           CASE WHEN user_id NOT IN (SELECT user_id FROM src_users) THEN 'unknown'
                WHEN user_id IN (FROM needed) THEN 'blocked'
                ELSE 'deleted' END AS outcome
    FROM asked
)
SELECT user_id, outcome, if(outcome = 'deleted', wallets, 0) AS wallets_deleted
FROM decided
