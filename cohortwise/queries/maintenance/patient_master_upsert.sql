SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at),
       timezone('UTC', min(loaded_at) OVER (PARTITION BY patient_id)) AS first_loaded_at
FROM patients
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_id
    ORDER BY loaded_at DESC, deceased DESC, birth_date DESC NULLS LAST, full_name DESC,
             gender DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST
) = 1
