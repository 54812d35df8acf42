WITH periods AS (
    SELECT *,
           coalesce(start_date > max(end_date) OVER (
               PARTITION BY patient_id ORDER BY start_date, end_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), true) AS opens_stay
    FROM (
        SELECT DISTINCT patient_id, timezone('UTC', start_date) AS start_date, timezone('UTC', end_date) AS end_date
        FROM encounters
        WHERE lower(encounter_class) = 'inpatient' AND patient_id <> '' AND end_date >= start_date
    )
),
stays AS (
    SELECT patient_id, min(start_date) AS stay_start, max(end_date) AS stay_end, count(*) AS n_periods
    FROM (
        SELECT *, sum(opens_stay::INTEGER) OVER (PARTITION BY patient_id ORDER BY start_date, end_date) AS stay
        FROM periods
    )
    GROUP BY patient_id, stay
)
SELECT stays.*,
       coalesce(lead(stay_start) OVER (PARTITION BY patient_id ORDER BY stay_start) <= stay_end + INTERVAL 30 DAY,
                false) AS readmitted,
       diabetes IS TRUE AS diabetes,
       hypertension IS TRUE AS hypertension
FROM stays
LEFT JOIN {{chronic_flags}} USING (patient_id)
