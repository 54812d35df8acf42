SELECT patient_id, metric, value
FROM {{tracked_observations}}
QUALIFY row_number() OVER (
    PARTITION BY patient_id, metric ORDER BY value IS NULL, effective_date DESC NULLS FIRST, value DESC
) = 1
