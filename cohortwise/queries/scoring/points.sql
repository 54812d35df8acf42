-- The relation "unscored", which the enclosing query defines, with one point per threshold reached.
SELECT *,
       len([t FOR t IN [40, 55, 70] IF age >= t]) AS age_points,
       len([t FOR t IN [25, 30, 35] IF bmi >= t AND NOT isnan(bmi)]) AS bmi_points,
       len([t FOR t IN [130, 140, 160] IF systolic_bp >= t AND NOT isnan(systolic_bp)]) AS systolic_points,
       len([t FOR t IN [5.7, 6.5, 6.5] IF hba1c >= t AND NOT isnan(hba1c)]) AS hba1c_points,
       2 * len([flag FOR flag IN [diabetes, hypertension] IF flag]) AS diagnosis_points,
       age_points + bmi_points + systolic_points + hba1c_points + diagnosis_points AS risk_score,
       ['faible', 'modéré', 'élevé'][least(risk_score // 4, 2) + 1] AS risk_category
FROM unscored
