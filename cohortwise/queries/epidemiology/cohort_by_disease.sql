-- Each cohort row once per disease, with that disease's flag and the other one's.
SELECT *,
       unnest(['diabetes', 'hypertension']) AS disease,
       unnest([diabetes, hypertension]) AS is_case,
       unnest([hypertension, diabetes]) AS other_disease
FROM {{banded_cohort}}
