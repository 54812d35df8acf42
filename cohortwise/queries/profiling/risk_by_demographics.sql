SELECT dimension, level, count(*) AS n, avg(risk_score) AS mean_risk_score,
       100 * avg(high_risk::INTEGER) AS high_risk_pct
FROM (
    SELECT *, unnest(['age_band', 'gender', 'state']) AS dimension, unnest([age_band, gender, state]) AS level
    FROM {{banded_cohort}}
)
GROUP BY ALL
