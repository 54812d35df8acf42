WITH ages AS (
    SELECT age, count(*) AS n, sum(risk_score) AS total, sum(risk_score * risk_score) AS squares
    FROM {{cohort_build}}
    WHERE age BETWEEN 0 AND 120
    GROUP BY age
),
splits AS (
    SELECT middle.age AS middle_from, old.age AS old_from, unnest((SELECT list(age) FROM ages)) AS age
    FROM ages middle
    JOIN ages old ON middle.age < old.age
    WHERE middle.age > (SELECT min(age) FROM ages)
),
ranges AS (
    SELECT middle_from, old_from, 1 + (age >= middle_from)::INTEGER + (age >= old_from)::INTEGER AS segment,
           min(age) AS age_from, max(age) AS age_to, sum(n)::BIGINT AS n, sum(total) / sum(n) AS mean_risk_score,
           sum(squares) - sum(total) * sum(total) / sum(n) AS error
    FROM splits
    JOIN ages USING (age)
    GROUP BY ALL
)
SELECT segment, age_from, age_to, n, mean_risk_score
FROM ranges
ORDER BY round(sum(error) OVER (PARTITION BY middle_from, old_from), 7), middle_from, old_from, segment
LIMIT 3
