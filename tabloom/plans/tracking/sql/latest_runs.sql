SELECT run_id, row_number() OVER (ORDER BY run_id DESC)::INTEGER AS position,
       started_at, experiment, model_name, status, metrics['rmse'] AS rmse
FROM {{finite_metrics}}
QUALIFY position <= 100
