SELECT patient_id, disease, effective_date::DATE AS alert_day, max(value) AS peak_value
FROM (
    SELECT *, CASE WHEN metric = 'hba1c' AND value >= 6.5 THEN 'diabetes'
                   WHEN metric = 'systolic_bp' AND value >= 140 THEN 'hypertension' END AS disease
    FROM {{dated_readings}}
) readings
WHERE disease IS NOT NULL
  AND patient_id IN (SELECT patient_id FROM patients GROUP BY patient_id HAVING NOT bool_or(deceased))
  AND NOT EXISTS (
      SELECT 1 FROM conditions
      WHERE conditions.patient_id = readings.patient_id AND contains(lower(condition_label), disease)
  )
GROUP BY ALL
