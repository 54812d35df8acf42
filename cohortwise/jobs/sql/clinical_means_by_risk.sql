-- Mean systolic pressure, HbA1c and glucose per risk category; they should rise with the category.
WITH means AS (
    SELECT risk_category, avg(systolic_bp) AS pressure, avg(hba1c) AS hba1c, avg(glucose) AS glucose
    FROM {patients}
    GROUP BY ALL
)
SELECT risk_category,
       round(pressure, 1) AS tension_systolique_moyenne,
       round(hba1c, 2) AS hba1c_moyenne,
       round(glucose, 1) AS glycemie_moyenne
FROM means
