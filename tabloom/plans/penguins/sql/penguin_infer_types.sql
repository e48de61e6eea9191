SELECT column_name, count(word) AS present_cells,
       count(*) FILTER (regexp_full_match(word, '[+-]?[0-9]{1,18}')) AS integer_cells, count(x) AS numeric_cells,
       CASE present_cells WHEN 0 THEN 'string' WHEN integer_cells THEN 'bigint' WHEN numeric_cells THEN 'double'
            ELSE 'string' END AS inferred_type,
       present_cells < count(*) AS has_missing
FROM {{penguin_cells}}
GROUP BY column_name
