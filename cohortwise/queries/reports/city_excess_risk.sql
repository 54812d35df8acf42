SELECT city, count(*) AS n, 100 * avg(high_risk::INTEGER) AS rate, overall_rate, rate - overall_rate AS excess_pts
FROM (SELECT *, 100 * avg(high_risk::INTEGER) OVER () AS overall_rate FROM {{banded_cohort}})
WHERE city IS NOT NULL
GROUP BY city, overall_rate
