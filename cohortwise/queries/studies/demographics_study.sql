WITH patients AS {{patients_flatten}}
SELECT 'size' AS section, 'patients' AS item, count(*)::DOUBLE AS value FROM patients
UNION ALL
SELECT 'gender', gender, n FROM {{gender_counts}}
UNION ALL
SELECT 'age', unnest(['mean', 'min', 'max']), unnest([avg(age), min(age), max(age)]) FROM patients
UNION ALL
SELECT 'age_bin', bin::VARCHAR, n FROM {{age_histogram}}
UNION ALL
SELECT 'city', * FROM {{top_cities}}
