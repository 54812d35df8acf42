SELECT age_band AS tranche_age,
       count(*) AS nb_patients,
       count(*) FILTER (diabetes) AS nb_diabetiques,
       (2000 * nb_diabetiques + nb_patients) // (2 * nb_patients) / 10 AS prevalence_pct
FROM {{banded_cohort}}
GROUP BY age_band
ORDER BY age_band
