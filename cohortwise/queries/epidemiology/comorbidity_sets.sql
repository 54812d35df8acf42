-- Frequent sets grow by one larger code at a time, each with the patients who have it.
WITH RECURSIVE held AS {{patient_codes}},
frequent AS (
    SELECT patient_id, [code] AS members FROM held
    UNION ALL
    SELECT patient_id, list_append(members, code)
    FROM frequent
    JOIN held USING (patient_id)
    WHERE code > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, code)
            >= (SELECT greatest(5, count(DISTINCT patient_id) / 500) FROM patients)
)
SELECT array_to_string(members, '+') AS codes, len(members)::INTEGER AS n_codes, count(*) AS n_patients,
       100 * count(*) / (SELECT count(DISTINCT patient_id) FROM patients) AS pct
FROM frequent
WHERE len(members) >= 2
GROUP BY members
