WITH history AS {{risk_history}},
stays AS (SELECT DISTINCT patient_id, year(stay_start) AS year FROM {{inpatient_readmissions}}),
trials AS (
    SELECT now.risk_score,
           unnest(['diabetes', 'hypertension', 'admission']) AS outcome,
           unnest([NOT now.diabetes, NOT now.hypertension, true]) AS at_risk,
           unnest([later.diabetes, later.hypertension, stays.year IS NOT NULL]) AS event
    FROM history now
    JOIN history later ON later.patient_id = now.patient_id AND later.year = now.year + 1
    LEFT JOIN stays ON stays.patient_id = now.patient_id AND stays.year = later.year
),
tally AS (SELECT outcome, risk_score AS score, event, count(*) AS k FROM trials WHERE at_risk GROUP BY ALL),
areas AS (
    SELECT outcome, sum(a.k * b.k * (1 + sign(a.score - b.score)) / 2) / sum(a.k * b.k) AS auc
    FROM tally a JOIN tally b USING (outcome)
    WHERE a.event AND NOT b.event
    GROUP BY outcome
)
SELECT outcome, risk_score,
       sum(if(score = risk_score, k, 0))::BIGINT AS n,
       sum(if(score = risk_score AND event, k, 0))::BIGINT AS n_events,
       100 * n_events / nullif(n, 0) AS event_pct,
       100 * sum(if(event AND score >= risk_score, k, 0)) / sum(k) FILTER (event) AS sensitivity_pct,
       100 * sum(if(NOT event AND score < risk_score, k, 0)) / sum(k) FILTER (NOT event) AS specificity_pct,
       any_value(auc) AS auc
FROM (SELECT unnest(['diabetes', 'hypertension', 'admission']) AS outcome, range AS risk_score FROM range(17))
LEFT JOIN tally USING (outcome)
LEFT JOIN areas USING (outcome)
GROUP BY outcome, risk_score
