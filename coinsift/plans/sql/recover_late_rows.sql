-- The versions in the 24 hours behind the snapshot's cursor that it lacks.
SELECT transaction_id,
       updated_at::TIMESTAMP AS updated_at,
       if(transaction_id IN (SELECT transaction_id FROM src_transactions),
          'missed_version', 'missed_row') AS kind,
       status,
       usd_amount,
       received_at::TIMESTAMP AS received_at
FROM transaction_feed
ANTI JOIN src_transactions USING (transaction_id, updated_at)
WHERE (SELECT epoch_us(max(updated_at)) FROM src_transactions) - epoch_us(updated_at)
      BETWEEN 0 AND 86400000000
QUALIFY row_number() OVER (PARTITION BY transaction_id, updated_at ORDER BY received_at DESC) = 1
