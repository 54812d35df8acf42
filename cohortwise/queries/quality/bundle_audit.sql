WITH contents AS (
    SELECT file_name, count(*) FILTER (resource_type = 'Patient') AS people,
           count(*) FILTER (resource_type <> 'Patient') AS facts
    FROM {{bundle_resources}}
    GROUP BY file_name
)
SELECT file_name,
       CASE WHEN sound IS NULL THEN 'ignored' WHEN NOT sound THEN 'malformed'
            WHEN people > 0 THEN 'ok' ELSE 'no_patient' END AS status,
       CASE WHEN sound THEN len(entries) END AS n_entries,
       CASE WHEN sound THEN coalesce(people, 0) END AS n_patients,
       CASE WHEN sound THEN coalesce(facts, 0) END AS n_facts,
       CASE WHEN sound THEN nullif(min(file_name) OVER (PARTITION BY named.body), file_name) END AS copy_of
FROM bundle_files
LEFT JOIN {{bundle_entries}} named USING (file_name)
LEFT JOIN contents USING (file_name)
