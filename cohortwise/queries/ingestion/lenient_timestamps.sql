SELECT file_name, entry_pos, field, text,
       CASE
           WHEN text LIKE '0000%' THEN NULL
           WHEN regexp_full_match(text, '\d{4}') THEN try_cast(text || '-01-01' AS TIMESTAMP)
           WHEN regexp_full_match(text, '\d{4}-\d\d') THEN try_cast(text || '-01' AS TIMESTAMP)
           WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?)?') THEN try_cast(text AS TIMESTAMP)
           WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
               THEN timezone('UTC', try_cast(text AS TIMESTAMPTZ))
       END AS instant
FROM (
    SELECT file_name, entry_pos, field, r ->> ('$.' || field) AS text
    FROM (
        SELECT *, unnest(['onsetDateTime', 'effectiveDateTime', 'period.start', 'period.end']) AS field
        FROM {{bundle_resources}}
        WHERE resource_type <> 'Patient'
    )
)
WHERE text IS NOT NULL
