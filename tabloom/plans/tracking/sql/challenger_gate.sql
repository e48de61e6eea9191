SELECT *, lag(accuracy) OVER (PARTITION BY experiment, model_name ORDER BY run_id) AS previous_accuracy,
       CASE WHEN accuracy < 0.85 THEN 'below_floor' WHEN previous_accuracy IS NULL THEN 'accepted'
            WHEN round(accuracy - previous_accuracy, 9) < 0 THEN 'worse'
            WHEN round(accuracy - previous_accuracy, 9) < 0.005 THEN 'insignificant' ELSE 'accepted' END AS verdict
FROM {{accuracy_history}}
