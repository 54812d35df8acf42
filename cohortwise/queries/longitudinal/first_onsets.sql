SELECT patient_id, disease, timezone('UTC', min(onset_date)) AS onset_date
FROM (SELECT *, unnest(['diabetes', 'hypertension']) AS disease FROM conditions)
WHERE contains(lower(condition_label), disease) AND onset_date IS NOT NULL
GROUP BY ALL
