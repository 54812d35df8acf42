WITH people AS {{aged_patients}}
SELECT bin, lo, hi, count(*) FILTER (is_inside) AS n FROM {{age_bins}} GROUP BY ALL
