SELECT patient_id, flag_name, count(*) AS n_conditions, timezone('UTC', min(onset_date)) AS first_onset
FROM conditions
JOIN (SELECT flag_name, list(keyword) AS keywords FROM disease_keywords GROUP BY flag_name)
  ON list_bool_or([contains(lower(coalesce(condition_label, '')), keyword) FOR keyword IN keywords])
GROUP BY ALL
