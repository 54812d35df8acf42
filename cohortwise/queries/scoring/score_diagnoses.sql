SELECT screening_id, diabetes, hypertension, diagnosis_points FROM {{scored_forms}}
