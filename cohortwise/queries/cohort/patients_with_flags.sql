SELECT people.*, diabetes IS TRUE AS diabetes, hypertension IS TRUE AS hypertension
FROM {{aged_patients}} people
LEFT JOIN {{chronic_flags}} USING (patient_id)
