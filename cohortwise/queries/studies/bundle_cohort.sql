-- The cohort of the inbox: the flattened resources stand in for the entity tables.
WITH patients AS {{patients_flatten}},
conditions AS {{conditions_flatten}},
observations AS {{observations_flatten}}
SELECT * FROM {{cohort_build}}
