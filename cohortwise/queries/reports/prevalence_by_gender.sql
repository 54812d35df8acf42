SELECT gender,
       count(*) AS nb_patients,
       (2000 * count(*) FILTER (diabetes) + nb_patients) // (2 * nb_patients) / 10 AS prevalence_diabete_pct,
       (2000 * count(*) FILTER (hypertension) + nb_patients) // (2 * nb_patients) / 10 AS prevalence_hta_pct,
       (2000 * count(*) FILTER (diabetes AND hypertension) + nb_patients) // (2 * nb_patients) / 10
           AS comorbidite_pct
FROM {{cohort_build}}
GROUP BY gender
