SELECT artifact_id, parent_id, type_name AS parent_type, uri AS parent_uri
FROM {{parent_links}} JOIN artifacts ON id = parent_id
WHERE artifact_id IN (SELECT id FROM artifacts)
