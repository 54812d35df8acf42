SELECT risk_score, count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM {{cohort_build}}
GROUP BY risk_score
ORDER BY risk_score
