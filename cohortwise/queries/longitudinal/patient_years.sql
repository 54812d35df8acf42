-- Each patient id in each year that ends on or after its earliest birth date.
SELECT *
FROM (
    SELECT patient_id, min(birth_date) AS birth_date, unnest(range(2019, 2026))::INTEGER AS year
    FROM patients
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
)
WHERE birth_date IS NULL OR year(birth_date) <= year
