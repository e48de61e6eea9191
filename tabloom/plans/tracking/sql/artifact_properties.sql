SELECT id AS artifact_id, 'declared' AS origin, unnest(map_keys(properties)) AS property,
       unnest(map_values(properties)) AS value
FROM artifacts
UNION ALL
SELECT id, 'custom', unnest(map_keys(custom_properties)), unnest(map_values(custom_properties)) FROM artifacts
