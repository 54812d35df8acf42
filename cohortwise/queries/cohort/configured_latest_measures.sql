SELECT patient_id, metric, value, obs_code,
       timezone('UTC', effective_date) AS effective_date,
       count(*) OVER (PARTITION BY patient_id, metric) AS n_readings
FROM observations
JOIN metric_codes USING (obs_code)
WHERE NOT isnan(value)
QUALIFY row_number() OVER (
    PARTITION BY patient_id, metric ORDER BY effective_date DESC NULLS FIRST, value DESC, obs_code DESC
) = 1
