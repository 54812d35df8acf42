SELECT patient_id,
       coalesce(bool_or(contains(lower(condition_label), 'diabetes')), false) AS diabetes,
       coalesce(bool_or(contains(lower(condition_label), 'hypertension')), false) AS hypertension
FROM conditions
GROUP BY patient_id
