SELECT * FROM {{aged_patients}} LEFT JOIN {{latest_observations_pivot}} USING (patient_id)
