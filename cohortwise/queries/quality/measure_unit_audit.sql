SELECT metric, unit, count(*) AS n,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY metric) AS pct,
       count(DISTINCT patient_id) FILTER (patient_id <> '') AS n_patients,
       median(value) AS median,
       coalesce(unit = first(unit) OVER (PARTITION BY metric ORDER BY count(unit) DESC, unit), false) AS is_main
FROM {{tracked_observations}}
WHERE value IS NOT NULL
GROUP BY metric, unit
