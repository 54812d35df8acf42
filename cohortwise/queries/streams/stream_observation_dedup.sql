SELECT DISTINCT patient_id, obs_code, obs_label, CASE WHEN NOT isnan(value) THEN value END AS value, unit,
       timezone('UTC', effective_date) AS effective_date
FROM observations
