SELECT experiment, model_name,
       coalesce(list_sort(list(DISTINCT version) FILTER (stage = 'Production')), []) AS production_versions,
       coalesce(max(version) FILTER (stage = 'Production'), max(version)) AS serving_version,
       len(production_versions) = 0 AS is_fallback
FROM model_runs
WHERE version IS NOT NULL
GROUP BY experiment, model_name
