SELECT risk_category, n, round_even(1000 * n / nullif(sum(n) OVER (), 0), 0) / 10 AS pct
FROM {{risk_category_counts}}
ORDER BY n DESC, list_position(['faible', 'modéré', 'élevé'], risk_category)
