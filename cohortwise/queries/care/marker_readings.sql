-- The harmonized readings, up to the report date, of the measure by which each disease is diagnosed.
SELECT patient_id, effective_date, value,
       if(metric = 'hba1c', 'diabetes', 'hypertension') AS disease,
       value >= if(metric = 'hba1c', 6.5, 140) AS is_high
FROM {{harmonized_readings}}
WHERE metric IN ('hba1c', 'systolic_bp')
