SELECT screening_id, age, age_points FROM {{scored_forms}}
