SELECT count(*) AS n_patients,
       100 * avg(diabetes::INTEGER) AS diabetes_pct,
       100 * avg(hypertension::INTEGER) AS hypertension_pct,
       100 * avg((diabetes AND hypertension)::INTEGER) AS comorbidity_pct,
       100 * avg(high_risk::INTEGER) AS high_risk_pct
FROM {{banded_cohort}}
