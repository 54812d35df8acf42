SELECT risk_category,
       round(avg(systolic_bp), 1) AS tension_systolique_moyenne,
       round(avg(hba1c), 2) AS hba1c_moyenne,
       round(avg(glucose), 1) AS glycemie_moyenne
FROM {{cohort_build}}
GROUP BY ALL
