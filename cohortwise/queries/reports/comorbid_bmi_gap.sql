SELECT avg(bmi) FILTER (diabetes AND hypertension) AS comorbid_bmi,
       avg(bmi) AS overall_bmi,
       comorbid_bmi - overall_bmi AS gap
FROM {{cohort_build}}
