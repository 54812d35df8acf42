-- Diabetes prevalence in each age band that has patients.
WITH banded AS (SELECT age_band(age) AS tranche_age, diabetes FROM {patients}),
bands AS (SELECT tranche_age, count(*) AS nb_patients, count_if(diabetes) AS nb_diabetiques FROM banded GROUP BY ALL)
SELECT *, percent_half_up(nb_diabetiques, nb_patients) AS prevalence_pct
FROM bands
ORDER BY tranche_age
