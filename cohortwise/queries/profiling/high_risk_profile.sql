WITH padded AS (SELECT * FROM {{high_risk_patients}} UNION ALL BY NAME SELECT NULL AS bmi),
cells AS (
    SELECT unnest(['age', 'bmi', 'systolic_bp', 'hba1c']) AS attribute,
           unnest([age, bmi, systolic_bp, hba1c]) AS value
    FROM padded
),
texts AS (
    SELECT attribute, text, count(text) AS copies
    FROM (SELECT unnest(['gender', 'city']) AS attribute, unnest([gender, city]) AS text FROM padded)
    GROUP BY ALL
)
SELECT * FROM {{number_statistics}}
UNION ALL BY NAME
SELECT attribute, sum(copies)::BIGINT AS n, count(text) AS n_unique,
       first(text ORDER BY copies DESC, text) AS top, nullif(max(copies), 0) AS freq
FROM texts
GROUP BY attribute
