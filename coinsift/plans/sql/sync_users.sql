-- The current accepted version of each of the users, cleaned.
SELECT user_id,
       username,
       email,
       coalesce(full_name, '') AS full_name,
       coalesce(nullif(country_code, ''), 'XX') AS country_code,
       coalesce(nullif(kyc_level, ''), 'basic') AS kyc_level,
       if(is_verified, 1, 0) AS is_verified,
       coalesce(risk_score, 0)::DOUBLE::FLOAT AS risk_score,
       date_trunc('millisecond', registration_date::TIMESTAMP) AS registration_date,
       date_trunc('millisecond', last_login::TIMESTAMP) AS last_login,
       date_trunc('millisecond', created_at::TIMESTAMP) AS created_at,
       date_trunc('millisecond', updated_at::TIMESTAMP) AS updated_at
FROM (FROM src_users UNION ALL BY NAME FROM user_feed)
WHERE (
    user_id < 0 OR registration_date IS NULL OR created_at IS NULL OR updated_at IS NULL
    OR strlen(country_code) > 2
) IS NOT TRUE
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY date_trunc('millisecond', updated_at::TIMESTAMP) DESC NULLS LAST,
             received_at DESC NULLS LAST
) = 1
