SELECT count(*) FILTER (high_risk) AS n_high, 100 * avg(high_risk::INTEGER) AS pct FROM {{banded_cohort}}
