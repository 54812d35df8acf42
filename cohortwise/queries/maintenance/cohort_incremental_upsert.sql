SELECT * FROM {{cohort_build}}
