SELECT experiment, round_id, criterion, run_id, model_name, score, count(*) OVER contest AS candidates
FROM (
    UNPIVOT (
        SELECT experiment, round_id, run_id, model_name, metrics['test_accuracy'] AS test_accuracy,
               metrics['val_f1_score'] AS val_f1_score, metrics['rmse'] AS rmse,
               (metrics['accuracy'] + metrics['f1_score']) / 2 AS accuracy_f1
        FROM {{finite_metrics}}
        WHERE status = 'FINISHED'
    ) ON test_accuracy, val_f1_score, accuracy_f1, rmse INTO NAME criterion VALUE score
)
WINDOW contest AS (PARTITION BY experiment, round_id, criterion)
QUALIFY row_number() OVER (contest ORDER BY round(if(criterion = 'rmse', score, -score), 9), run_id) = 1
