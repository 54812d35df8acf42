SELECT * EXCLUDE (age, bmi, systolic_bp, hba1c, diabetes, hypertension) FROM {{scored_forms}}
