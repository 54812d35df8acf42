SELECT periods.*, count(metric) AS n_readings,
       count(*) FILTER (metric = 'bmi') AS n_bmi,
       count(*) FILTER (metric = 'systolic_bp') AS n_systolic,
       count(*) FILTER (metric = 'hba1c') AS n_hba1c
FROM (
    SELECT DISTINCT patient_id, timezone('UTC', start_date) AS start_date, timezone('UTC', end_date) AS end_date
    FROM encounters
    WHERE patient_id <> '' AND end_date >= start_date
) periods
LEFT JOIN {{dated_readings}} readings
  ON readings.patient_id = periods.patient_id AND effective_date BETWEEN start_date AND end_date
GROUP BY ALL
