WITH judged AS (
    SELECT run_id, split, cover_type, (cover_type = prediction)::INTEGER AS hit,
           count(*) OVER (PARTITION BY run_id, split, cover_type) AS support,
           count(*) OVER (PARTITION BY run_id, split, prediction) AS predicted
    FROM run_predictions JOIN forest_cover ON row_id = id
    WHERE dataset = 'forest_cover' AND isfinite(prediction)
)
SELECT run_id, split, count(*) AS row_count, avg(hit) AS accuracy, avg(hit * support / predicted) AS weighted_precision,
       avg(hit) AS weighted_recall, avg(2 * hit * support / (support + predicted)) AS weighted_f1
FROM judged
GROUP BY ALL
