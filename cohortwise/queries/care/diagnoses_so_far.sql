-- Each patient's diseases on the report date, with the day of the first onset if any is recorded.
SELECT patient_id, disease, true AS diagnosed, timezone('UTC', min(onset_date))::DATE AS onset_day
FROM (SELECT *, unnest(['diabetes', 'hypertension']) AS disease FROM conditions)
WHERE contains(lower(condition_label), disease)
  AND (onset_date IS NULL OR timezone('UTC', onset_date) < TIMESTAMP '2026-08-19')
GROUP BY patient_id, disease
