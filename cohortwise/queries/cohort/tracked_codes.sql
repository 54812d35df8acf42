-- The LOINC codes of the five tracked measures.
SELECT *
FROM (VALUES ('39156-5', 'bmi'), ('8480-6', 'systolic_bp'), ('8462-4', 'diastolic_bp'),
             ('4548-4', 'hba1c'), ('2339-0', 'glucose')) codes(obs_code, metric)
