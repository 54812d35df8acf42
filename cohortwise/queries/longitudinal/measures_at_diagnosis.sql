SELECT onsets.patient_id, disease, onset_date,
       max(effective_date) FILTER (effective_date <= onset_date) AS before_date,
       first(value ORDER BY effective_date DESC, value DESC) FILTER (effective_date <= onset_date) AS before_value,
       min(effective_date) FILTER (effective_date > onset_date) AS after_date,
       first(value ORDER BY effective_date, value DESC) FILTER (effective_date > onset_date) AS after_value
FROM {{first_onsets}} onsets
LEFT JOIN {{dated_readings}} readings
  ON readings.patient_id = onsets.patient_id AND metric = if(disease = 'diabetes', 'hba1c', 'systolic_bp')
WHERE onsets.patient_id <> ''
GROUP BY ALL
