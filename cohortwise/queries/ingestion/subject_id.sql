SELECT file_name, entry_pos, resource_type, r ->> '$.subject.reference' AS subject, subject_id AS patient_id
FROM {{bundle_resources}}
WHERE resource_type <> 'Patient'
