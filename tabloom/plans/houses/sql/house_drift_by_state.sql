WITH cells AS (
    SELECT state, column_name, value, day < DATE '2025-03-08' AS earlier,
           stddev_pop(if(earlier, value, NULL)) OVER (PARTITION BY state, column_name) AS deviation
    FROM {{listing_measures}}
    WHERE column_name IN ('price', 'bed', 'bath', 'acre_lot')
), counts AS (
    SELECT state, column_name, value, max(deviation) AS deviation,
           count_if(earlier) AS old_rows, count_if(NOT earlier) AS new_rows
    FROM cells
    GROUP BY ALL
), areas AS (
    SELECT *, (lead(value) OVER rising - value) * abs(sum(old_rows) OVER rising / sum(old_rows) OVER whole
                                                    - sum(new_rows) OVER rising / sum(new_rows) OVER whole) AS area
    FROM counts
    WINDOW whole AS (PARTITION BY state, column_name), rising AS (PARTITION BY state, column_name ORDER BY value)
), scores AS (
    SELECT state, column_name, sum(old_rows)::BIGINT AS reference_rows, sum(new_rows)::BIGINT AS current_rows,
           coalesce(sum(area), 0) / greatest(max(deviation), 0.001) AS score
    FROM areas
    GROUP BY ALL
    HAVING reference_rows > 0 AND current_rows > 0
)
SELECT state, reference_rows, current_rows, count_if(score >= 0.1)::INTEGER AS drifted_columns,
       max(score) FILTER (column_name = 'price') AS target_score,
       drifted_columns >= 2 OR target_score > 0.05 AS drift
FROM scores
GROUP BY state, reference_rows, current_rows
