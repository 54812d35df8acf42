WITH followed AS (
    SELECT patient_id
    FROM {{cohort_build}}
    WHERE bmi > 28 AND systolic_bp > 140
    GROUP BY patient_id
    HAVING NOT bool_or(deceased)
),
tests AS (
    SELECT *, test_day - lag(test_day) OVER (PARTITION BY patient_id ORDER BY test_day) AS gap
    FROM (SELECT DISTINCT patient_id, effective_date::DATE AS test_day FROM {{dated_readings}} WHERE metric = 'hba1c')
    WHERE test_day <= DATE '2026-08-18'
)
SELECT patient_id, count(test_day) AS n_test_days, max(test_day) AS last_test,
       (DATE '2026-08-18' - last_test)::INTEGER AS days_since,
       max(gap)::INTEGER AS longest_gap_days,
       days_since IS NULL OR days_since > 180 AS overdue
FROM followed
LEFT JOIN tests USING (patient_id)
GROUP BY patient_id
