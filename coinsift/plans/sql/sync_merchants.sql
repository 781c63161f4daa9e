-- The current accepted version of each of the merchants, cleaned.
SELECT merchant_id,
       merchant_name,
       coalesce(nullif(merchant_category, ''), 'general') AS merchant_category,
       coalesce(nullif(country_code, ''), 'XX') AS country_code,
       coalesce(nullif(risk_level, ''), 'low') AS risk_level,
       if(is_active, 1, 0) AS is_active,
       date_trunc('millisecond', created_at::TIMESTAMP) AS created_at
FROM (FROM src_merchants UNION ALL BY NAME FROM merchant_feed)
WHERE (
    merchant_id < 0 OR created_at IS NULL OR strlen(country_code) > 2
) IS NOT TRUE
QUALIFY row_number() OVER (
    PARTITION BY merchant_id
    ORDER BY date_trunc('millisecond', created_at::TIMESTAMP) DESC NULLS LAST,
             received_at DESC NULLS LAST
) = 1
