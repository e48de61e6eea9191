WITH cells AS (
    SELECT *, if(('0x' || md5('42:' || id)[:8])::BIGINT % 3 = 2, 'eval', 'train') AS split,
           if(split = 'train', x, NULL)::DOUBLE AS seen,
           CASE WHEN feature IN ('elevation', 'slope', 'horizontal_distance_to_hydrology') THEN '0_1'
                WHEN feature IN ('hillshade_noon', 'horizontal_distance_to_fire_points') THEN 'zscore'
                ELSE 'minmax' END AS kind
    FROM {{plot_measures}}
), scaled AS (
    SELECT id, split, cover_type, feature || '_scaled_' || kind AS name,
           if(kind = 'zscore', (x - avg(seen) OVER own) / coalesce(nullif(stddev_pop(seen) OVER own, 0), 1),
              (x - min(seen) OVER own) / coalesce(nullif(max(seen) OVER own - min(seen) OVER own, 0), 1)) AS value
    FROM cells
    WINDOW own AS (PARTITION BY feature)
), wide AS (
    PIVOT scaled ON name IN (
        'elevation_scaled_0_1', 'slope_scaled_0_1', 'horizontal_distance_to_hydrology_scaled_0_1',
        'vertical_distance_to_hydrology_scaled_minmax', 'horizontal_distance_to_roadways_scaled_minmax',
        'hillshade_9am_scaled_minmax', 'hillshade_noon_scaled_zscore', 'horizontal_distance_to_fire_points_scaled_zscore'
    ) USING max(value) GROUP BY id, split, cover_type
)
SELECT * EXCLUDE (cover_type), cover_type FROM wide
