SELECT age_group, 100 * avg(diabetes::INTEGER) AS diabetes_pct
FROM (VALUES ('18-29', 19, 30), ('30-44', 31, 45), ('45-59', 46, 60), ('60-74', 61, 75), ('75+', 76, 120))
     age_groups(age_group, youngest, oldest)
LEFT JOIN {{cohort_build}} ON age BETWEEN youngest AND oldest
GROUP BY age_group
