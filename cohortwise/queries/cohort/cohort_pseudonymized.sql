SELECT sha256('study-2026' || patient_id) AS patient_key, * EXCLUDE (patient_id, full_name, birth_date)
FROM {{cohort_build}}
