SELECT feature, COLUMNS('_missing_share$'), COLUMNS('_distinct$'), COLUMNS('_mean$'), COLUMNS('_stddev$')
FROM (
    PIVOT (
        SELECT feature, side, value, if(is_text, NULL, value)::DOUBLE AS x
        FROM {{encounter_cells}}
        WHERE feature NOT IN ('id', 'dataset')
    ) ON side IN ('train', 'eval')
    USING avg((value IS NULL)::INTEGER) AS missing_share, count(DISTINCT value) AS "distinct",
          avg(x) AS mean, stddev_pop(x) AS stddev
    GROUP BY feature
)
