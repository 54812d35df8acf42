SELECT * FROM {{cohort_build}} WHERE gender IN ('female', 'male') AND age BETWEEN 30 AND 75 AND hypertension
