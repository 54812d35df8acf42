SELECT screening_id, systolic_bp, systolic_points FROM {{scored_forms}}
