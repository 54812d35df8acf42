WITH metric_codes AS {{tracked_codes}}
SELECT * EXCLUDE (obs_code) FROM {{configured_latest_measures}}
