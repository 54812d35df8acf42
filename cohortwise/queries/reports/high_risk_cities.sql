SELECT *, (2000 * nb_risque_eleve + nb_patients) // (2 * nb_patients) / 10 AS taux_risque_eleve_pct
FROM (
    SELECT city, count(*) AS nb_patients, count(*) FILTER (high_risk) AS nb_risque_eleve
    FROM {{banded_cohort}}
    GROUP BY city
)
WHERE nb_patients >= 10
ORDER BY taux_risque_eleve_pct DESC, city NULLS LAST
LIMIT 15
