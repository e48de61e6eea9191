SELECT run_id, split, count(*) AS row_count, sqrt(avg((price::DOUBLE - prediction) ** 2)) AS rmse,
       CASE WHEN count(DISTINCT price) > 1 THEN 1 - rmse ** 2 / var_pop(price) END AS r2
FROM run_predictions JOIN houses ON row_id = id
WHERE dataset = 'houses' AND isfinite(prediction)
GROUP BY run_id, split
