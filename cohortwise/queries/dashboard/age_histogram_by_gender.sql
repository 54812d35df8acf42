WITH people AS {{cohort_filter}}
SELECT bin, gender, lo, hi, count(*) FILTER (is_inside) AS n FROM {{age_bins}} GROUP BY ALL
