WITH cells AS (
    SELECT unnest(['bmi', 'systolic_bp', 'diastolic_bp', 'hba1c', 'glucose']) AS attribute,
           unnest([bmi, systolic_bp, diastolic_bp, hba1c, glucose]) AS value
    FROM (SELECT * FROM {{cohort_build}} UNION ALL BY NAME SELECT NULL AS bmi)
)
SELECT * RENAME (attribute AS metric) FROM {{number_statistics}}
