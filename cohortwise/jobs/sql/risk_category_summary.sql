-- Each risk category's size, share, mean age and mean BMI, from low risk to high.
WITH categories AS (
    SELECT risk_category, count(*) AS nb_patients, avg(age) AS mean_age, avg(bmi) AS mean_bmi
    FROM {patients}
    GROUP BY ALL
),
placed AS (SELECT *, sum(nb_patients) OVER () AS everyone, severity(risk_category) AS place FROM categories)
SELECT risk_category,
       nb_patients,
       percent_half_up(nb_patients, everyone) AS part_pct,
       round(mean_age, 1) AS age_moyen,
       round(mean_bmi, 1) AS imc_moyen
FROM placed
ORDER BY place
