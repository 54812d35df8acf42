WITH measures AS (
    SELECT patient_id,
           last(value ORDER BY effective_date, value) FILTER (metric = 'bmi') AS bmi,
           last(value ORDER BY effective_date, value) FILTER (metric = 'systolic_bp') AS systolic_bp,
           last(value ORDER BY effective_date, value) FILTER (metric = 'hba1c') AS hba1c
    FROM {{harmonized_readings}}
    GROUP BY patient_id
),
recorded AS (
    SELECT patient_id, age, diabetes, hypertension,
           risk_score AS recorded_score, risk_category AS recorded_category
    FROM {{cohort_build}}
),
unscored AS (SELECT * FROM recorded LEFT JOIN measures USING (patient_id))
SELECT recorded_category, risk_category AS harmonized_category, count(*) AS n,
       avg(risk_score - recorded_score) AS mean_score_change
FROM {{scored}}
GROUP BY ALL
