WITH registry AS (
    SELECT *, coalesce(-metrics['rmse'], (metrics['accuracy'] + metrics['f1_score']) / 2) AS score,
           row_number() OVER (PARTITION BY experiment, model_name ORDER BY version DESC, run_id DESC) = 1 AS newest
    FROM {{finite_metrics}}
    WHERE version IS NOT NULL
), winners AS (
    SELECT experiment, first(model_name ORDER BY round_id DESC, round(score, 9) DESC, run_id) AS winner
    FROM registry
    WHERE status = 'FINISHED' AND score IS NOT NULL
    GROUP BY experiment
)
SELECT run_id, experiment, model_name, version, stage AS old_stage,
       CASE WHEN winner IS NULL THEN stage WHEN model_name != winner THEN 'Archived' WHEN newest THEN 'Production'
            WHEN stage = 'Production' THEN 'Archived' ELSE stage END AS new_stage
FROM registry LEFT JOIN winners USING (experiment)
