WITH exposures AS (
    SELECT disease, is_case,
           unnest(['age', 'bmi', 'systolic_bp', 'hba1c', 'male', 'other_disease']) AS factor,
           unnest([age >= 55, bmi >= 30, systolic_bp >= 140, hba1c >= 6.5,
                   CASE WHEN gender IN ('male', 'female') THEN gender = 'male' END, other_disease]) AS exposed
    FROM (
        SELECT * FROM {{cohort_by_disease}}
        UNION ALL BY NAME
        SELECT unnest(['diabetes', 'hypertension']) AS disease
    )
),
tallies AS (
    SELECT disease, factor,
           count(*) FILTER (exposed AND is_case) AS a,
           count(*) FILTER (exposed AND NOT is_case) AS b,
           count(*) FILTER (NOT exposed AND is_case) AS c,
           count(*) FILTER (NOT exposed AND NOT is_case) AS d
    FROM exposures
    GROUP BY ALL
)
SELECT disease, factor, a AS exposed_cases, b AS exposed_others, c AS unexposed_cases, d AS unexposed_others,
       CASE WHEN least(a, b, c, d) > 0 THEN (a / b) / (c / d) END AS odds_ratio,
       odds_ratio * exp(-1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS ci_low,
       odds_ratio * exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS ci_high
FROM tallies
