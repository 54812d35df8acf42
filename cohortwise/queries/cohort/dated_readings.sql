SELECT * FROM {{tracked_observations}} WHERE value IS NOT NULL AND effective_date IS NOT NULL
