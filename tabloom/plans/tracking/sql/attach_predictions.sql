SELECT coalesce(row_id, id) AS row_id, run_id, split, cover_type AS actual,
       if(isfinite(prediction), prediction, NULL) AS prediction,
       CASE WHEN id IS NULL THEN 'prediction_only' WHEN run_id IS NULL THEN 'label_only' ELSE 'both' END AS matched
FROM (SELECT * FROM run_predictions WHERE dataset = 'forest_cover') FULL JOIN forest_cover ON row_id = id
