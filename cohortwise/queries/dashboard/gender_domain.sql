SELECT DISTINCT gender FROM patients WHERE gender IS NOT NULL ORDER BY gender
