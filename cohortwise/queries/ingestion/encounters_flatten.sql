WITH times AS {{lenient_timestamps}}
SELECT file_name, entry_pos,
       subject_id AS patient_id,
       r ->> '$.class.code' AS encounter_class,
       starts.instant AS start_date,
       ends.instant AS end_date
FROM {{bundle_resources}}
LEFT JOIN (SELECT * FROM times WHERE field = 'period.start') starts USING (file_name, entry_pos)
LEFT JOIN (SELECT * FROM times WHERE field = 'period.end') ends USING (file_name, entry_pos)
WHERE resource_type = 'Encounter'
