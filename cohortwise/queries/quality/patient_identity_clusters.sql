WITH RECURSIVE links AS (
    SELECT DISTINCT a.patient_id AS source, b.patient_id AS target
    FROM patients a
    JOIN patients b ON a.birth_date = b.birth_date AND lower(a.full_name) = lower(b.full_name)
    WHERE a.full_name <> '' AND a.patient_id <> b.patient_id
),
reach AS (
    SELECT DISTINCT patient_id, patient_id AS reached FROM patients WHERE patient_id IS NOT NULL
    UNION
    SELECT patient_id, target FROM reach JOIN links ON source = reached
)
SELECT patient_id, min(reached) AS person_id, count(*) AS n_ids FROM reach GROUP BY patient_id
