-- The batch manifest without its creation time.
SELECT ((position - 1) // 15000 + 1)::INTEGER AS batch_id, count(*)::INTEGER AS batch_size,
       arg_min(id, position) AS first_id, arg_max(id, position) AS last_id
FROM (SELECT id, row_number() OVER (ORDER BY loaded_at, id) AS position FROM {{house_clean}})
GROUP BY ALL
