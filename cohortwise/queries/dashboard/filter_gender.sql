SELECT * FROM {{cohort_build}} WHERE gender = 'female'
