SELECT run_id, experiment, model_name, metrics['test_accuracy'] AS accuracy
FROM {{finite_metrics}}
WHERE status = 'FINISHED' AND accuracy IS NOT NULL
