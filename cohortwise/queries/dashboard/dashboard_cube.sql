SELECT grouping(gender, age, diabetes, hypertension)::INTEGER AS rolled_up,
       gender, age, diabetes, hypertension,
       count(*) AS n,
       count(*) FILTER (high_risk) AS n_high_risk,
       sum(risk_score)::BIGINT AS risk_score_sum
FROM {{banded_cohort}}
WHERE age IS NOT NULL
GROUP BY CUBE (gender, age, diabetes, hypertension)
HAVING count(*) > 0
