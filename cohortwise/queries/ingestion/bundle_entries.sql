-- Each file with a bundle's name: whether it is exactly one JSON object, and its list of entries.
SELECT file_name,
       body,
       coalesce(json_type(doc) = 'OBJECT', false) AS sound,
       CASE WHEN json_type(doc, '$.entry') = 'ARRAY' THEN json_extract(doc, '$.entry[*]') ELSE [] END AS entries
FROM (SELECT file_name, body, CASE WHEN json_valid(body) THEN body END AS doc FROM bundle_files)
WHERE ends_with(file_name, '.json') AND NOT contains(file_name, '/')
