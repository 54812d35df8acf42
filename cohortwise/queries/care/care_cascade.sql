WITH living AS (
    SELECT patient_id, disease, diagnosed
    FROM {{cohort_by_disease}}
    LEFT JOIN {{diagnoses_so_far}} USING (patient_id, disease)
    GROUP BY ALL
    HAVING NOT bool_or(deceased)
),
latest AS (
    SELECT *, DATE '2026-08-18' - effective_date::DATE <= 365 AS is_recent
    FROM {{marker_readings}}
    QUALIFY row_number() OVER (PARTITION BY patient_id, disease ORDER BY effective_date DESC, value DESC) = 1
)
SELECT disease,
       count(*) FILTER (diagnosed OR is_high) AS n_affected,
       count(*) FILTER (diagnosed) AS n_diagnosed,
       count(*) FILTER (diagnosed AND is_recent) AS n_monitored,
       count(*) FILTER (diagnosed AND is_recent AND NOT is_high) AS n_controlled,
       100 * n_controlled / nullif(n_affected, 0) AS controlled_pct
FROM (SELECT unnest(['diabetes', 'hypertension']) AS disease)
LEFT JOIN living USING (disease)
LEFT JOIN latest USING (patient_id, disease)
GROUP BY disease
