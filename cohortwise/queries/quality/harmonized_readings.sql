SELECT patient_id, obs_code, metric, converted AS value, standard_unit AS unit,
       timezone('UTC', effective_date) AS effective_date
FROM (
    SELECT * REPLACE (trim(obs_code) AS obs_code),
           CASE trim(obs_code) || ' ' || lower(trim(unit))
               WHEN '8480-6 kpa' THEN value * 7.50062
               WHEN '8462-4 kpa' THEN value * 7.50062
               WHEN '4548-4 mmol/mol' THEN value * 0.09148 + 2.152
               WHEN '2339-0 mmol/l' THEN value * 18.016
               ELSE value
           END AS converted
    FROM observations
)
JOIN {{tracked_codes}} USING (obs_code)
JOIN (VALUES ('bmi', 'kg/m2', 10, 80), ('systolic_bp', 'mmHg', 60, 260), ('diastolic_bp', 'mmHg', 30, 160),
             ('hba1c', '%', 3, 20), ('glucose', 'mg/dL', 40, 400)) standards(metric, standard_unit, low, high)
     USING (metric)
WHERE converted BETWEEN low AND high AND timezone('UTC', effective_date) < TIMESTAMP '2026-08-19'
