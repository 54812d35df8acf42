WITH targets AS (
    SELECT state, age_band, count(*) AS n,
           count(*) FILTER (high_risk) AS n_high_risk,
           count(*) - count(hba1c) AS n_untested,
           count(*) FILTER (hba1c >= 6.5 AND NOT diabetes OR systolic_bp >= 140 AND NOT hypertension)
               AS n_undiagnosed
    FROM {{banded_cohort}}
    WHERE NOT deceased
    GROUP BY ALL
)
SELECT *,
       CASE WHEN n >= 10 THEN (
           SELECT 1 + count(*)
           FROM targets other
           WHERE other.n >= 10 AND other.n_high_risk * own.n > own.n_high_risk * other.n
       )::INTEGER END AS priority
FROM targets own
