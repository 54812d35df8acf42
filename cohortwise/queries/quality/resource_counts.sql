SELECT resource_type, count(file_name) AS n
FROM (SELECT unnest(['Patient', 'Condition', 'Observation', 'Encounter']) AS resource_type)
LEFT JOIN {{bundle_resources}} USING (resource_type)
GROUP BY resource_type
