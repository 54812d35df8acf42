SELECT patient_id, gender, age, city, state, diabetes, hypertension,
       bmi, systolic_bp, diastolic_bp, hba1c, glucose, risk_score, risk_category
FROM {{cohort_csv_read}}
