SELECT file_name, entry_pos,
       r ->> '$.deceasedDateTime' AS death_time,
       r ->> '$.deceasedBoolean' AS death_flag,
       coalesce(death_time <> '' OR (r -> '$.deceasedBoolean')::VARCHAR = 'true', false) AS deceased
FROM {{bundle_resources}}
WHERE resource_type = 'Patient'
