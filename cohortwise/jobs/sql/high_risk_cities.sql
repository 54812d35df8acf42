-- The cities with the highest rate of high-risk patients, among those large enough to rank.
WITH marked AS (SELECT city, is_high_risk(risk_category) AS high_risk FROM {patients}),
cities AS (SELECT city, count(*) AS nb_patients, count_if(high_risk) AS nb_risque_eleve FROM marked GROUP BY ALL)
SELECT *, percent_half_up(nb_risque_eleve, nb_patients) AS taux_risque_eleve_pct
FROM cities
WHERE nb_patients >= :min_city_size
ORDER BY taux_risque_eleve_pct DESC, city NULLS LAST
LIMIT :ranked_cities
