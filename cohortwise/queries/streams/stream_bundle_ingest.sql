SELECT file_name, lower(resource_type) || 's' AS output, count(*) AS n FROM {{bundle_resources}} GROUP BY ALL
UNION ALL
SELECT file_name, 'rejected_files', 1 FROM {{bundle_entries}} WHERE NOT sound
