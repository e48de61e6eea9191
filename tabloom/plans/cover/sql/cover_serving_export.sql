SELECT id, elevation, slope, horizontal_distance_to_hydrology, vertical_distance_to_hydrology,
       horizontal_distance_to_roadways, hillshade_9am, hillshade_noon, horizontal_distance_to_fire_points
FROM forest_cover
QUALIFY row_number() OVER (ORDER BY md5('42:' || id)) <= round(count(*) OVER () / 5)
