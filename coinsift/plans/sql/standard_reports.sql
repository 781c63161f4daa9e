-- The lines of the five standard reports.
WITH lines(report_no, report, id, code, measure) AS (
    SELECT 1, 'summary', NULL::BIGINT, 'all', coalesce(sum(usd_amount), 0) FROM src_transactions
    UNION ALL
    SELECT 2, 'high_risk', transaction_id, NULL, risk_score
    FROM src_transactions WHERE risk_score > 70
    UNION ALL
    SELECT 3, 'user_stats', coalesce(user_id, 0), NULL, count(*) FROM src_transactions GROUP BY 3
    UNION ALL
    SELECT 4, 'large_amounts', transaction_id, NULL, usd_amount
    FROM src_transactions WHERE usd_amount > 1000000
    UNION ALL
    SELECT 5, 'by_country', NULL, coalesce(nullif(country_code, ''), 'XX'),
           coalesce(sum(usd_amount), 0)
    FROM src_transactions GROUP BY 4
)
SELECT report_no,
       report,
       row_number() OVER (PARTITION BY report_no ORDER BY measure DESC, id, code)::INT AS line_no,
       coalesce(code, id::VARCHAR) AS subject,
       measure::DECIMAL(28, 2) AS measure
FROM lines
QUALIFY line_no <= 10
