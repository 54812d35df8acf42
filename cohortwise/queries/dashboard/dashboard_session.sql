WITH selected AS (
    SELECT * FROM filter_choices
    LEFT JOIN {{cohort_csv_read}}
      ON (coalesce(len(genders), 0) = 0 OR list_contains(genders, gender))
     AND age BETWEEN coalesce(age_min, age) AND coalesce(age_max, age)
     AND diabetes >= only_diabetes
     AND hypertension >= only_hypertension
),
ages AS (
    SELECT choice_id, gender, age, min(age) OVER choice AS low, max(age) OVER choice AS high
    FROM selected
    WHERE age IS NOT NULL
    WINDOW choice AS (PARTITION BY choice_id)
)
SELECT choice_id, 'kpi' AS panel, unnest(['n', 'diabetes_pct', 'hypertension_pct', 'mean_risk_score']) AS item,
       NULL::VARCHAR AS series,
       unnest([count(age), 100 * avg(diabetes::INTEGER), 100 * avg(hypertension::INTEGER), avg(risk_score)]) AS value
FROM selected
GROUP BY choice_id
UNION ALL
SELECT choice_id, 'risk', label, NULL, count(*) FILTER (risk_category = label)
FROM (SELECT *, unnest(['faible', 'modéré', 'élevé']) AS label FROM selected)
GROUP BY choice_id, label
UNION ALL
SELECT choice_id, 'points', 'n', NULL, count(bmi + systolic_bp) FROM selected GROUP BY choice_id
UNION ALL
SELECT choice_id, 'city', city, NULL, count(*)
FROM selected
WHERE city IS NOT NULL
GROUP BY choice_id, city
QUALIFY row_number() OVER (PARTITION BY choice_id ORDER BY count(*) DESC, city) <= 10
UNION ALL
SELECT choice_id, 'age', bin::VARCHAR, gender,
       count(*) FILTER (bin = if(low = high, 11, least(20 * (age - low) // nullif(high - low, 0) + 1, 20)))
FROM (SELECT *, unnest(range(1, 21)) AS bin FROM ages)
GROUP BY choice_id, bin, gender
