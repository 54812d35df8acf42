SELECT bmi, systolic_bp, risk_category, age, gender
FROM {{cohort_filter}}
WHERE bmi IS NOT NULL AND systolic_bp IS NOT NULL
