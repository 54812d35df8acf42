WITH unscored AS (
    SELECT * FROM {{patients_with_flags}} LEFT JOIN {{latest_observations_pivot}} USING (patient_id)
)
SELECT * FROM {{scored}}
