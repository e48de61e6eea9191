-- The runs, without their null and non-finite metrics.
SELECT * REPLACE (map_from_entries([entry FOR entry IN map_entries(metrics) IF isfinite(entry.value)]) AS metrics)
FROM model_runs
