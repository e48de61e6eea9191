SELECT feature, if(is_text, 'STRING', 'INT') AS feature_type, count(value) = count(*) AS required,
       CASE WHEN is_text AND count(DISTINCT value) BETWEEN 1 AND 100
            THEN list_sort(list(DISTINCT value) FILTER (value IS NOT NULL)) END AS domain
FROM {{encounter_cells}}
WHERE side = 'train' AND feature NOT IN ('id', 'dataset')
GROUP BY feature, is_text
