SELECT DISTINCT patient_id, condition_code AS code
FROM conditions
WHERE condition_code IS NOT NULL AND patient_id IN (SELECT patient_id FROM patients)
