SELECT file_name, entry_pos,
       r ->> '$.id' AS patient_id,
       full_name,
       r ->> '$.gender' AS gender,
       CASE WHEN regexp_full_match(r ->> '$.birthDate', '\d{4}(-\d\d){0,2}')
            THEN try_cast(left((r ->> '$.birthDate') || '-01-01', 10) AS DATE) END AS birth_date,
       r ->> '$.address[0].city' AS city,
       r ->> '$.address[0].state' AS state,
       deceased,
       floor((DATE '2026-08-18' - birth_date) / 365)::BIGINT AS age
FROM {{bundle_resources}}
JOIN {{full_name}} USING (file_name, entry_pos)
JOIN {{deceased_flag}} USING (file_name, entry_pos)
