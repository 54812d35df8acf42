WITH cohort AS {{cohort_build}}
SELECT patient_id, 'age_60_plus' AS reason FROM cohort WHERE age >= 60
UNION ALL
SELECT patient_id, 'high_bmi_and_pressure' FROM cohort WHERE bmi > 28 AND systolic_bp > 140
UNION ALL
SELECT patient_id, 'comorbid' FROM cohort WHERE diabetes AND hypertension
