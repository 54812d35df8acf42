SELECT file_name, entry_pos,
       subject_id AS patient_id,
       r ->> '$.code.coding[0].code' AS condition_code,
       coalesce(nullif(r ->> '$.code.coding[0].display', ''), r ->> '$.code.text') AS condition_label,
       instant AS onset_date,
       r ->> '$.clinicalStatus.coding[0].code' AS clinical_status
FROM {{bundle_resources}}
LEFT JOIN (SELECT * FROM {{lenient_timestamps}} WHERE field = 'onsetDateTime') USING (file_name, entry_pos)
WHERE resource_type = 'Condition'
