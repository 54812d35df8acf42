SELECT diabetes_pct, hypertension_pct, comorbidity_pct FROM {{executive_summary}}
