SELECT state, disease, count(*) AS n, count(*) FILTER (is_case) AS cases, sum(stratum_rate) AS expected_cases,
       cases / nullif(expected_cases, 0) * 100 * any_value(overall_rate) AS standardized_pct
FROM (
    SELECT *,
           avg(is_case::INTEGER) OVER (PARTITION BY disease, gender, age_band) AS stratum_rate,
           avg(is_case::INTEGER) OVER (PARTITION BY disease) AS overall_rate
    FROM {{cohort_by_disease}}
    WHERE age IS NOT NULL
)
GROUP BY state, disease
