-- Each amount as a ratio to its user's mean and as a standard score.
SELECT *,
       usd_amount / nullif(avg(usd_amount) OVER own, 0) AS amount_ratio,
       (usd_amount - avg(usd_amount) OVER own) / nullif(stddev_pop(usd_amount) OVER own, 0)
           AS amount_z
FROM (SELECT transaction_id, user_id, coalesce(usd_amount, 0)::DECIMAL(18, 2) AS usd_amount
      FROM src_transactions)
WHERE user_id <> 0
WINDOW own AS (PARTITION BY user_id)
