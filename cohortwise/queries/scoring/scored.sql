-- The relation "unscored", which the enclosing query defines, with its score and category.
SELECT * EXCLUDE (age_points, bmi_points, systolic_points, hba1c_points, diagnosis_points) FROM {{points}}
