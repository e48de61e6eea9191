WITH counts AS (
    SELECT run_id, split, cover_type AS actual, TRY_CAST(prediction AS INTEGER) AS predicted, count(*) AS cases
    FROM run_predictions JOIN forest_cover ON row_id = id
    WHERE dataset = 'forest_cover' AND predicted = prediction
    GROUP BY ALL
), classes AS (
    SELECT run_id, split, actual FROM counts UNION SELECT run_id, split, predicted FROM counts
)
SELECT run_id, split, actual, predicted, coalesce(cases, 0) AS row_count
FROM classes
JOIN classes AS others(run_id, split, predicted) USING (run_id, split)
LEFT JOIN counts USING (run_id, split, actual, predicted)
