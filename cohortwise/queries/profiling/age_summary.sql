WITH cells AS (SELECT 'age' AS attribute, age::DOUBLE AS value FROM {{aged_patients}} UNION ALL SELECT 'age', NULL)
SELECT * EXCLUDE (attribute) FROM {{number_statistics}}
