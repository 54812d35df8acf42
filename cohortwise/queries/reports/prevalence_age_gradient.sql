SELECT *, pct - lag(pct) OVER (PARTITION BY disease ORDER BY age_band) AS delta_pts
FROM (SELECT disease, age_band, 100 * avg(is_case::INTEGER) AS pct FROM {{cohort_by_disease}} GROUP BY ALL)
