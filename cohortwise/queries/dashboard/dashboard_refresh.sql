-- The dashboard sees the export, in which an empty gender or city has become null.
WITH patients AS (SELECT * REPLACE (nullif(gender, '') AS gender, nullif(city, '') AS city) FROM patients),
selected AS {{cohort_filter}}
SELECT 'gender_option' AS panel, gender AS item, NULL::VARCHAR AS series,
       (row_number() OVER (ORDER BY gender))::DOUBLE AS value
FROM {{gender_domain}}
UNION ALL
SELECT 'age_bound', unnest(['min', 'max']), NULL, unnest([age_min, age_max]) FROM {{age_bounds}}
UNION ALL
SELECT 'kpi', unnest(['n', 'diabetes_pct', 'hypertension_pct', 'mean_risk_score']), NULL,
       unnest([count(*), 100 * avg(diabetes::INTEGER), 100 * avg(hypertension::INTEGER), avg(risk_score)])
FROM selected
UNION ALL
SELECT 'risk', risk_category, NULL, count(risk_score)
FROM (SELECT unnest(['faible', 'modéré', 'élevé']) AS risk_category)
LEFT JOIN selected USING (risk_category)
GROUP BY risk_category
UNION ALL
(SELECT 'city', city, NULL, count(*) FROM selected WHERE city IS NOT NULL GROUP BY city ORDER BY 4 DESC, 2 LIMIT 10)
UNION ALL
SELECT 'age', bin::VARCHAR, gender, n FROM {{age_histogram_by_gender}}
