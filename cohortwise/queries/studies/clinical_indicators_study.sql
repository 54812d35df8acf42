WITH patients AS {{patients_flatten}},
conditions AS {{conditions_flatten}},
observations AS {{observations_flatten}}
SELECT 'prevalence' AS section,
       unnest(['diabetes', 'hypertension', 'comorbidity']) AS item,
       unnest([diabetes_pct, hypertension_pct, comorbidity_pct]) AS value
FROM {{overall_prevalence}}
UNION ALL
SELECT 'diabetes_by_age', * FROM {{diabetes_by_age_cut}}
UNION ALL
SELECT metric,
       unnest(['n', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']),
       unnest([n, mean, std, min, p25, p50, p75, max])
FROM {{clinical_describe}}
