WITH RECURSIVE categories AS (SELECT unnest(['faible', 'modéré', 'élevé']) AS risk_category),
chances AS (
    SELECT from_category, to_category,
           coalesce(coalesce(sum(n), 0) / sum(sum(n)) OVER (PARTITION BY from_category),
                    (from_category = to_category)::DOUBLE) AS chance
    FROM (SELECT risk_category AS from_category, unnest(['faible', 'modéré', 'élevé']) AS to_category
          FROM categories)
    LEFT JOIN {{risk_transitions}} USING (from_category, to_category)
    GROUP BY from_category, to_category
),
sizes AS (
    SELECT 2025 AS year, risk_category, count(patient_id)::DOUBLE AS expected_patients
    FROM categories
    LEFT JOIN (SELECT * FROM {{risk_history}} WHERE year = 2025) USING (risk_category)
    GROUP BY risk_category
    UNION ALL
    SELECT year + 1, to_category, sum(expected_patients * chance)
    FROM sizes
    JOIN chances ON from_category = risk_category
    WHERE year < 2035
    GROUP BY year, to_category
)
SELECT * FROM sizes WHERE year > 2025
