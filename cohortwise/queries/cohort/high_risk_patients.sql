SELECT * FROM {{cohort_build}} WHERE risk_score >= 8
