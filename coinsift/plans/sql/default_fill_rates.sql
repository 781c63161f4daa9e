-- How often each column of the transaction feed is null or empty, per day.
WITH versions AS (
    SELECT DISTINCT received_at::DATE AS day, COLUMNS(*)::VARCHAR FROM transaction_feed
)
SELECT day,
       column_name,
       count(*) AS row_count,
       count(*) FILTER (content IS NULL) AS null_count,
       count(*) FILTER (content = '') AS empty_count,
       (null_count + empty_count) / row_count AS fill_rate
FROM versions
UNPIVOT INCLUDE NULLS (content FOR column_name IN (
    user_id, from_wallet_id, to_wallet_id, to_address, currency, usd_amount, fee,
    transaction_type, status, network, confirmations, risk_score, is_flagged, flag_reason,
    ip_address, device_id, country_code
))
GROUP BY 1, 2
