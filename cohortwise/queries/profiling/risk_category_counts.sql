SELECT risk_category, count(risk_score) AS n
FROM (SELECT unnest(['faible', 'modéré', 'élevé']) AS risk_category, unnest([1, 2, 3]) AS place)
LEFT JOIN {{cohort_build}} USING (risk_category)
GROUP BY risk_category, place
ORDER BY place
