-- The cohort with its left-closed age band, and with being at high risk as a flag.
SELECT *,
       CASE WHEN age < 30 THEN '18-29'
            WHEN age < 45 THEN '30-44'
            WHEN age < 60 THEN '45-59'
            WHEN age < 75 THEN '60-74'
            ELSE '75+' END AS age_band,
       risk_score >= 8 AS high_risk
FROM {{cohort_build}}
