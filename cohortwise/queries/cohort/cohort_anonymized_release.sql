WITH by_city AS (
    SELECT *, count(*) OVER (PARTITION BY gender, age_band, state, city) >= 5 AS has_city FROM {{banded_cohort}}
),
by_state AS (
    SELECT *, count(*) OVER (PARTITION BY gender, age_band, state) >= 5 AS has_state FROM by_city WHERE NOT has_city
)
SELECT 'city' AS place_level, gender, age_band, state, city, diabetes, hypertension, risk_category
FROM by_city WHERE has_city
UNION ALL
SELECT 'state', gender, age_band, state, NULL, diabetes, hypertension, risk_category
FROM by_state WHERE has_state
UNION ALL
SELECT 'none', gender, age_band, NULL, NULL, diabetes, hypertension, risk_category
FROM by_state WHERE NOT has_state
QUALIFY count(*) OVER (PARTITION BY gender, age_band) >= 5
