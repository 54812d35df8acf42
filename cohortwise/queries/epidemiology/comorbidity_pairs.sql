WITH held AS (SELECT *, count(*) OVER (PARTITION BY code) AS n FROM {{patient_codes}})
SELECT a.code AS code_a, b.code AS code_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
       100 * count(*) / (SELECT count(DISTINCT patient_id) FROM patients) AS comorbidity_pct,
       count(*) * (SELECT count(DISTINCT patient_id) FROM patients) / (a.n * b.n) AS lift
FROM held a
JOIN held b ON a.patient_id = b.patient_id AND a.code < b.code
GROUP BY a.code, b.code, a.n, b.n
