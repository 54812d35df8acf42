WITH history AS {{risk_history}}
SELECT later.year, earlier.risk_category AS from_category, later.risk_category AS to_category, count(*) AS n,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY later.year, earlier.risk_category) AS pct,
       avg(later.risk_score - earlier.risk_score) AS mean_score_change
FROM history earlier
JOIN history later ON later.patient_id = earlier.patient_id AND later.year = earlier.year + 1
GROUP BY later.year, earlier.risk_category, later.risk_category
