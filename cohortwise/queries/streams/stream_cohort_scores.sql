WITH patients AS (
    SELECT *
    FROM patients
    WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY loaded_at DESC, birth_date DESC NULLS LAST) = 1
)
SELECT patient_id, age, diabetes, hypertension, bmi, systolic_bp, hba1c, risk_score, risk_category
FROM {{cohort_build}}
