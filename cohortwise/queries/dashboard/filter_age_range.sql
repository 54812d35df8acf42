SELECT * FROM {{cohort_build}} WHERE age BETWEEN 30 AND 75
