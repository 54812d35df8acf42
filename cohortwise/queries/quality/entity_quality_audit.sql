WITH entity_rows AS (
    SELECT 'patients' AS table_name, patient_id, timezone('UTC', birth_date::TIMESTAMP) AS dated, loaded_at,
           row_number() OVER (PARTITION BY patient_id, full_name, gender, birth_date, city, state, deceased) AS copy
    FROM patients
    UNION ALL
    SELECT 'conditions', patient_id, onset_date, loaded_at,
           row_number() OVER (PARTITION BY patient_id, condition_code, condition_label, onset_date, clinical_status)
    FROM conditions
    UNION ALL
    SELECT 'observations', patient_id, effective_date, loaded_at,
           row_number() OVER (PARTITION BY patient_id, obs_code, obs_label, value, unit, effective_date)
    FROM observations
    UNION ALL
    SELECT 'encounters', patient_id, start_date, loaded_at,
           row_number() OVER (PARTITION BY patient_id, encounter_class, start_date, end_date)
    FROM encounters
)
SELECT table_name, count(copy) AS n_rows,
       count(*) FILTER (copy > 1) AS n_repeats,
       count(copy) FILTER (coalesce(patient_id, '') = '') AS n_no_id,
       count(*) FILTER (patient_id <> '' AND known IS NULL) AS n_orphans,
       count(copy) FILTER (dated IS NULL) AS n_undated,
       count(*) FILTER (dated > loaded_at) AS n_future
FROM (SELECT unnest(['patients', 'conditions', 'observations', 'encounters']) AS table_name)
LEFT JOIN entity_rows USING (table_name)
LEFT JOIN (SELECT DISTINCT patient_id, true AS known FROM patients) USING (patient_id)
GROUP BY table_name
