SELECT date_trunc('month', effective_date)::DATE AS period, metric, count(*) AS n, avg(value) AS mean
FROM {{dated_readings}}
WHERE metric <> 'glucose'
GROUP BY ALL
