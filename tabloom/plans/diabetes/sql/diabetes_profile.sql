WITH cells AS (
    SELECT feature, value, if(is_text, value, NULL) AS word, if(is_text, NULL, value)::DOUBLE AS x,
           count(*) OVER (PARTITION BY feature, value) AS copies
    FROM {{encounter_cells}}
    WHERE feature NOT IN ('id', 'dataset')
)
SELECT feature, count(value) AS present, count(*) - count(value) AS missing, count(DISTINCT value) AS distinct_values,
       avg(x) AS mean, stddev_pop(x) AS stddev, sum((x = 0)::INTEGER)::BIGINT AS zeros, min(x) AS min_value,
       quantile_cont(x, 0.5) AS median, max(x) AS max_value,
       first(word ORDER BY copies DESC, word) FILTER (word IS NOT NULL) AS top_value,
       max(copies) FILTER (word IS NOT NULL) AS top_count, avg(length(word)) AS mean_length
FROM cells
GROUP BY feature
