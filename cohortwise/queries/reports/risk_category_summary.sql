SELECT risk_category,
       count(*) AS nb_patients,
       (2000 * nb_patients + total) // (2 * total) / 10 AS part_pct,
       round(avg(age), 1) AS age_moyen,
       round(avg(bmi), 1) AS imc_moyen
FROM (SELECT *, count(*) OVER () AS total FROM {{cohort_build}})
GROUP BY risk_category, total
ORDER BY min(risk_score)
