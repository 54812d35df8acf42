WITH names AS (SELECT unnest(['age', 'bmi', 'diastolic_bp', 'glucose', 'hba1c', 'systolic_bp']) AS name),
cells AS (
    SELECT *,
           rank() OVER (PARTITION BY name ORDER BY value) + (count(*) OVER (PARTITION BY name, value) - 1) / 2
               AS mean_rank
    FROM (
        SELECT row_number() OVER () AS id, age::DOUBLE AS age, bmi, diastolic_bp, glucose, hba1c, systolic_bp
        FROM {{cohort_build}}
        WHERE age + bmi + diastolic_bp + glucose + hba1c + systolic_bp IS NOT NULL
    )
    UNPIVOT (value FOR name IN (age, bmi, diastolic_bp, glucose, hba1c, systolic_bp))
)
SELECT a.name AS indicator_a, b.name AS indicator_b, count(y.id) AS n,
       nullif(corr(x.value, y.value), 'NaN') AS pearson,
       nullif(corr(x.mean_rank, y.mean_rank), 'NaN') AS spearman
FROM names a
JOIN names b ON a.name < b.name
LEFT JOIN cells x ON x.name = a.name
LEFT JOIN cells y ON y.name = b.name AND y.id = x.id
GROUP BY ALL
