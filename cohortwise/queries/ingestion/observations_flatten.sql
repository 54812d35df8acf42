SELECT file_name, entry_pos,
       subject_id AS patient_id,
       r ->> '$.code.coding[0].code' AS obs_code,
       coalesce(nullif(r ->> '$.code.coding[0].display', ''), r ->> '$.code.text') AS obs_label,
       CASE WHEN json_type(r, '$.valueQuantity.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(r ->> '$.valueQuantity.value' AS DOUBLE) END AS value,
       r ->> '$.valueQuantity.unit' AS unit,
       instant AS effective_date
FROM {{bundle_resources}}
LEFT JOIN (SELECT * FROM {{lenient_timestamps}} WHERE field = 'effectiveDateTime') USING (file_name, entry_pos)
WHERE resource_type = 'Observation'
