WITH patients AS {{patients_flatten}},
conditions AS {{conditions_flatten}},
observations AS {{observations_flatten}},
described AS {{high_risk_profile}}
SELECT unnest(['category_n', 'category_pct']) AS section, risk_category AS item, unnest([n, pct]) AS value,
       NULL::VARCHAR AS label
FROM {{risk_category_share}}
UNION ALL
SELECT 'high_risk', unnest(['n', 'pct']), unnest([n_high, pct]), NULL FROM {{high_risk_share}}
UNION ALL
SELECT attribute,
       unnest(['n', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']),
       unnest([n, mean, std, min, p25, p50, p75, max]),
       NULL
FROM described WHERE attribute NOT IN ('gender', 'city')
UNION ALL
SELECT attribute,
       unnest(['n', 'n_unique', 'top', 'freq']),
       unnest([n, n_unique, NULL, freq]),
       unnest([NULL, NULL, top, NULL])
FROM described WHERE attribute IN ('gender', 'city')
