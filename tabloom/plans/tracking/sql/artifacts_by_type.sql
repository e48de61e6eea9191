SELECT id AS artifact_id, type_name, replace(uri, '/srv/mlstore/', './') AS short_uri
FROM artifacts
WHERE type_name = 'Schema'
