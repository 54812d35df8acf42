SELECT patient_id, metric, count(*) AS n, min(effective_date) AS first_date, max(effective_date) AS last_date,
       regr_slope(value, epoch(effective_date) / (365 * 86400)) AS slope_per_year
FROM (SELECT DISTINCT patient_id, metric, effective_date, value FROM {{dated_readings}} WHERE patient_id <> '')
GROUP BY patient_id, metric
HAVING last_date >= first_date + INTERVAL 365 DAY
