SELECT feature AS column_name, value, count(*) AS row_count,
       nullif(count(value), 0) / sum(count(value)) OVER (PARTITION BY feature) AS share
FROM {{encounter_cells}}
WHERE is_text
GROUP BY feature, value
