SELECT age_band, gender, count(*) AS n,
       100 * avg(diabetes::INTEGER) AS diabetes_pct,
       100 * avg(hypertension::INTEGER) AS hypertension_pct
FROM {{banded_cohort}}
GROUP BY ALL
