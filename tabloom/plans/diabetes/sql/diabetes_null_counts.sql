SELECT feature AS column_name, if(is_text, 'text', 'numeric') AS column_kind,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (value IS NULL OR value IN ('?', '', 'None', 'NULL')) AS missing_count,
       missing_count / count(*) AS missing_share
FROM {{encounter_cells}}
GROUP BY feature, is_text
HAVING missing_count > 0
