SELECT screening_id, hba1c, hba1c_points FROM {{scored_forms}}
