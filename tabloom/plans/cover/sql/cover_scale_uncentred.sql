WITH plots AS (
    SELECT *, if(row_number() OVER (ORDER BY md5('42:' || id)) <= ceil(count(*) OVER () / 5), 'test', 'train') AS split
    FROM forest_cover
), shares AS (
    SELECT *,
           count_if(split = 'train') OVER (PARTITION BY wilderness_area) / count_if(split = 'train') OVER () AS area,
           count_if(split = 'train') OVER (PARTITION BY soil_type) / count_if(split = 'train') OVER () AS soil
    FROM plots
)
SELECT id, split,
       COLUMNS('^(elevation|aspect|slope|.*distance.*|hillshade.*)$') / coalesce(nullif(stddev_pop(
           if(split = 'train', COLUMNS('^(elevation|aspect|slope|.*distance.*|hillshade.*)$'), NULL)) OVER (), 0), 1
       ) AS '\0',
       CASE area WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 1 / sqrt(area * (1 - area)) END AS wilderness_area_value,
       CASE soil WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 1 / sqrt(soil * (1 - soil)) END AS soil_type_value
FROM shares
