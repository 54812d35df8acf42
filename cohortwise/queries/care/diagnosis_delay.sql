WITH waits AS (
    SELECT disease,
           coalesce(onset_day, DATE '2026-08-18') - sign_day AS days,
           diagnosed
    FROM (SELECT patient_id, disease, min(effective_date)::DATE AS sign_day
          FROM {{marker_readings}} WHERE is_high GROUP BY ALL)
    JOIN (SELECT patient_id, disease FROM {{cohort_by_disease}} GROUP BY ALL HAVING NOT bool_or(deceased))
         USING (patient_id, disease)
    LEFT JOIN {{diagnoses_so_far}} USING (patient_id, disease)
    WHERE diagnosed IS NULL OR onset_day >= sign_day
),
steps AS (
    SELECT steps.disease, steps.days::INTEGER AS days, count(*) AS n_waiting,
           count(*) FILTER (diagnosed AND waits.days = steps.days) AS n_diagnosed
    FROM (SELECT DISTINCT disease, days FROM waits WHERE diagnosed) steps
    JOIN waits ON waits.disease = steps.disease AND waits.days >= steps.days
    GROUP BY steps.disease, steps.days
)
SELECT *, 100 * product(1 - n_diagnosed / n_waiting) OVER (PARTITION BY disease ORDER BY days) AS undiagnosed_pct
FROM steps
