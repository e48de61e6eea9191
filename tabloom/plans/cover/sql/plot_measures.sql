-- One row per plot and numeric feature.
UNPIVOT forest_cover ON COLUMNS(* EXCLUDE (id, wilderness_area, soil_type, cover_type)) INTO NAME feature VALUE x
