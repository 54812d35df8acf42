SELECT file_name, entry_pos, resource_type,
       r ->> '$.code.coding[0].display' AS display,
       r ->> '$.code.text' AS text,
       coalesce(nullif(display, ''), text) AS label
FROM {{bundle_resources}}
WHERE resource_type IN ('Condition', 'Observation')
