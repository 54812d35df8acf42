SELECT patient_id,
       max(value) FILTER (metric = 'bmi') AS bmi,
       max(value) FILTER (metric = 'diastolic_bp') AS diastolic_bp,
       max(value) FILTER (metric = 'glucose') AS glucose,
       max(value) FILTER (metric = 'hba1c') AS hba1c,
       max(value) FILTER (metric = 'systolic_bp') AS systolic_bp
FROM {{latest_observations}}
GROUP BY patient_id
