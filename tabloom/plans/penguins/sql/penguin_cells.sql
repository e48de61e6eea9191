-- One row per penguin and column, with the text that is present and the finite number it spells, if any.
SELECT id, column_name, if(cell IN ('', 'NA', '.'), NULL, cell) AS word,
       CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE) END AS x
FROM penguins UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
