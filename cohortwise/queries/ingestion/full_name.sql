SELECT *, trim(coalesce(given, '') || ' ' || coalesce(family, ''), ' ' || chr(9) || chr(10) || chr(13)) AS full_name
FROM (
    SELECT file_name, entry_pos,
           array_to_string(try_cast(r -> '$.name[0].given' AS VARCHAR[]), ' ') AS given,
           r ->> '$.name[0].family' AS family
    FROM {{bundle_resources}}
    WHERE resource_type = 'Patient'
)
