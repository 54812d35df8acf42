SELECT min(age) AS age_min, max(age) AS age_max FROM {{aged_patients}}
