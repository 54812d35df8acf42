WITH years AS {{patient_years}},
flags AS (
    SELECT years.patient_id, year,
           floor((make_date(year, 12, 31) - birth_date) / 365)::BIGINT AS age,
           count(*) FILTER (disease = 'diabetes') > 0 AS diabetes,
           count(*) FILTER (disease = 'hypertension') > 0 AS hypertension
    FROM years
    LEFT JOIN {{first_onsets}} onsets ON onsets.patient_id = years.patient_id AND year(onset_date) <= year
    GROUP BY ALL
),
measures AS (
    SELECT patient_id, year,
           last(value ORDER BY effective_date, value) FILTER (metric = 'bmi') AS bmi,
           last(value ORDER BY effective_date, value) FILTER (metric = 'systolic_bp') AS systolic_bp,
           last(value ORDER BY effective_date, value) FILTER (metric = 'hba1c') AS hba1c
    FROM years
    JOIN {{dated_readings}} USING (patient_id)
    WHERE year(effective_date) <= year
    GROUP BY ALL
),
unscored AS (SELECT * FROM flags LEFT JOIN measures USING (patient_id, year))
SELECT * FROM {{scored}}
