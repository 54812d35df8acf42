SELECT patient_id, age, bmi, systolic_bp, hba1c, risk_score, risk_category
FROM {{cohort_build}}
ORDER BY ALL NULLS LAST
LIMIT 5
