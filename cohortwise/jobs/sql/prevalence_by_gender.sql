-- The prevalence of diabetes, of hypertension and of both, per gender.
WITH genders AS (
    SELECT gender,
           count(*) AS nb_patients,
           count_if(diabetes) AS diabetic,
           count_if(hypertension) AS hypertensive,
           count_if(diabetes AND hypertension) AS comorbid
    FROM {patients}
    GROUP BY ALL
)
SELECT gender,
       nb_patients,
       percent_half_up(diabetic, nb_patients) AS prevalence_diabete_pct,
       percent_half_up(hypertensive, nb_patients) AS prevalence_hta_pct,
       percent_half_up(comorbid, nb_patients) AS comorbidite_pct
FROM genders
