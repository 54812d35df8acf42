SELECT * FROM {{cohort_build}} WHERE diabetes
