SELECT * FROM {{cohort_build}} WHERE hypertension
