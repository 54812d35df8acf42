SELECT * REPLACE (
    nullif(patient_id, '') AS patient_id, nullif(full_name, '') AS full_name, nullif(gender, '') AS gender,
    nullif(city, '') AS city, nullif(state, '') AS state
)
FROM {{cohort_build}}
