SELECT screening_id, bmi, bmi_points FROM {{scored_forms}}
