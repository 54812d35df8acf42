SELECT city, count(*) AS count FROM patients WHERE city IS NOT NULL GROUP BY city ORDER BY 2 DESC, 1 LIMIT 10
