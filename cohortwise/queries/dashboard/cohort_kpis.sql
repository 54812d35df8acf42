SELECT choice_id,
       count(risk_score) AS n,
       100 * avg(diabetes::INTEGER) AS diabetes_pct,
       100 * avg(hypertension::INTEGER) AS hypertension_pct,
       avg(risk_score) AS mean_risk_score
FROM filter_choices
LEFT JOIN {{cohort_build}}
  ON (coalesce(len(genders), 0) = 0 OR list_contains(genders, gender))
 AND age IS NOT NULL
 AND (age_min IS NULL OR age >= age_min)
 AND (age_max IS NULL OR age <= age_max)
 AND diabetes >= only_diabetes
 AND hypertension >= only_hypertension
GROUP BY choice_id
