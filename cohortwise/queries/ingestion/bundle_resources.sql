-- One row per clinical resource, as the JSON value r, with the patient id of its subject.
SELECT *,
       r ->> '$.resourceType' AS resource_type,
       replace(replace(coalesce(r ->> '$.subject.reference', ''), 'urn:uuid:', ''), 'Patient/', '') AS subject_id
FROM (
    SELECT file_name,
           (generate_subscripts(entries, 1) - 1)::INTEGER AS entry_pos,
           json_extract(unnest(entries), '$.resource') AS r
    FROM {{bundle_entries}}
)
WHERE (r ->> '$.resourceType') IN ('Patient', 'Condition', 'Observation', 'Encounter')
