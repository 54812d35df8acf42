SELECT date_trunc('week', timezone('UTC', effective_date))::TIMESTAMP - to_days(days_back) AS window_start,
       metric, count(*) AS n, avg(value) AS mean,
       count(*) FILTER (loaded_at > effective_date + INTERVAL 168 HOUR) AS n_late
FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM observations)
JOIN {{tracked_codes}} USING (obs_code)
WHERE effective_date IS NOT NULL AND NOT isnan(value)
GROUP BY ALL
