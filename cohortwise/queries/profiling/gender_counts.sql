SELECT gender, count(*) AS n, (SELECT count(*) FROM patients) AS cohort_size
FROM patients
WHERE gender IS NOT NULL
GROUP BY gender
ORDER BY n DESC, gender
