-- The reports see the export, in which an empty gender or city has become null.
WITH patients AS (SELECT * REPLACE (nullif(gender, '') AS gender, nullif(city, '') AS city) FROM patients)
SELECT 'diabetes_by_age_band' AS report, tranche_age AS level, measure, value::DOUBLE AS value
FROM {{diabetes_by_age_band}} UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (tranche_age))))
UNION ALL
SELECT 'prevalence_by_gender', *
FROM {{prevalence_by_gender}} UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (gender))))
UNION ALL
SELECT 'risk_category_summary', *
FROM {{risk_category_summary}} UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (risk_category))))
UNION ALL
SELECT 'high_risk_cities', *
FROM {{high_risk_cities}} UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (city))))
UNION ALL
SELECT 'clinical_means_by_risk', *
FROM {{clinical_means_by_risk}} UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (risk_category))))
