-- Each rule's confusion matrix against the flags.
WITH paced AS (
    SELECT *, count(*) OVER (
        PARTITION BY user_id
        ORDER BY date_trunc('millisecond', created_at::TIMESTAMP)
        RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW
    ) AS in_hour
    FROM src_transactions
), vetted AS (
    SELECT *, list_sort(list_distinct([
        if(country_code IN ('RU', 'CN', 'KP'), 'geographic', NULL),
        if(risk_score > 70, 'high_risk', NULL),
        if(usd_amount > 10000000, 'large_amount', NULL),
        if(usd_amount > 0 AND usd_amount % 1000 = 0, 'round_amount', NULL),
        if(user_id <> 0 AND created_at IS NOT NULL AND in_hour >= 5, 'velocity', NULL)
    ])) AS met
    FROM paced
), trials AS (
    SELECT unnest(['geographic', 'high_risk', 'large_amount', 'round_amount', 'velocity', 'any'])
               AS detector,
           met,
           coalesce(is_flagged, false) AS positive
    FROM vetted
), outcomes AS (
    SELECT *, if(detector = 'any', len(met) > 0, list_contains(met, detector)) AS caught FROM trials
)
SELECT detector,
       count(*) FILTER (caught AND positive) AS true_positives,
       count(*) FILTER (caught AND NOT positive) AS false_positives,
       count(*) FILTER (NOT caught AND positive) AS false_negatives,
       count(*) FILTER (NOT caught AND NOT positive) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM (VALUES ('geographic'), ('high_risk'), ('large_amount'), ('round_amount'),
       ('velocity'), ('any'))
         detectors(detector)
LEFT JOIN outcomes USING (detector)
GROUP BY 1
