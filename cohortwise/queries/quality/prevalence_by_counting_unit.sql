WITH records AS (SELECT * FROM {{patients_with_flags}} LEFT JOIN {{patient_identity_clusters}} USING (patient_id)),
counted AS (
    SELECT 'record' AS unit, diabetes, hypertension FROM records
    UNION ALL
    SELECT 'patient_id', bool_or(diabetes), bool_or(hypertension)
    FROM records WHERE patient_id IS NOT NULL GROUP BY patient_id
    UNION ALL
    SELECT 'person', bool_or(diabetes), bool_or(hypertension)
    FROM records WHERE patient_id IS NOT NULL GROUP BY person_id
)
SELECT unit, count(diabetes) AS n,
       100 * avg(diabetes::INTEGER) AS diabetes_pct,
       100 * avg(hypertension::INTEGER) AS hypertension_pct,
       100 * avg((diabetes AND hypertension)::INTEGER) AS comorbidity_pct
FROM (SELECT unnest(['record', 'patient_id', 'person']) AS unit)
LEFT JOIN counted USING (unit)
GROUP BY unit
