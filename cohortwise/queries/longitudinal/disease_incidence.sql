SELECT disease, year,
       count(people.patient_id) AS n_population,
       n_population - count(*) FILTER (year(onset_date) < year) AS n_at_risk,
       count(*) FILTER (year(onset_date) = year) AS n_new,
       100 * n_new / nullif(n_at_risk, 0) AS incidence_pct,
       100 * count(*) FILTER (year(onset_date) <= year) / nullif(n_population, 0) AS prevalence_pct
FROM (SELECT unnest(['diabetes', 'hypertension']) AS disease, range::INTEGER AS year FROM range(2019, 2026))
LEFT JOIN {{patient_years}} people USING (year)
LEFT JOIN {{first_onsets}} USING (patient_id, disease)
GROUP BY disease, year
