SELECT patient_id, obs_code, obs_label,
       CASE WHEN NOT isnan(value) THEN value END AS value,
       unit,
       make_timestamp(epoch_us(effective_date)) AS effective_date,
       metric
FROM observations
JOIN {{tracked_codes}} USING (obs_code)
