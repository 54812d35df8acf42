WITH people AS (
    SELECT *, count(*) OVER (PARTITION BY risk_category) AS everyone
    FROM (
        SELECT patient_id, arg_max(risk_category, risk_score) AS risk_category
        FROM {{cohort_build}}
        WHERE patient_id IS NOT NULL
        GROUP BY patient_id
    )
)
SELECT risk_category, encounter_class, count(*) AS n_encounters, count(DISTINCT patient_id) AS n_patients,
       100 * count(*) / any_value(everyone) AS per_100_patients,
       avg((epoch_us(end_date) - epoch_us(start_date)) / 3.6e9) FILTER (end_date >= start_date) AS mean_hours
FROM (SELECT DISTINCT patient_id, lower(encounter_class) AS encounter_class, start_date, end_date FROM encounters)
JOIN people USING (patient_id)
GROUP BY ALL
