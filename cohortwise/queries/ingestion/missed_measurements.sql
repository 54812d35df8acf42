WITH found AS (SELECT * FROM {{bundle_resources}} WHERE resource_type = 'Observation'),
places AS (
    SELECT file_name, entry_pos, -1 AS component_pos, r AS place FROM found
    UNION ALL
    SELECT file_name, entry_pos, (generate_subscripts(parts, 1) - 1)::INTEGER, unnest(parts)
    FROM (SELECT *, json_extract(r, '$.component[*]') AS parts FROM found)
),
first_tracked AS (
    SELECT *
    FROM (
        SELECT *, generate_subscripts(codings, 1) AS coding_pos, unnest(codings) ->> '$.code' AS obs_code
        FROM (SELECT *, json_extract(place, '$.code.coding[*]') AS codings FROM places)
    )
    JOIN {{tracked_codes}} USING (obs_code)
    QUALIFY row_number() OVER (PARTITION BY file_name, entry_pos, component_pos ORDER BY coding_pos) = 1
)
SELECT file_name, entry_pos, component_pos, patient_id, metric,
       try_cast(place ->> '$.valueQuantity.value' AS DOUBLE) AS value,
       place ->> '$.valueQuantity.unit' AS unit,
       effective_date
FROM first_tracked
JOIN {{observations_flatten}} USING (file_name, entry_pos)
WHERE (component_pos >= 0 OR coding_pos > 1)
  AND json_type(place, '$.valueQuantity.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
