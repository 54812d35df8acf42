SELECT screening_id, risk_score, risk_category FROM {{scored_forms}}
