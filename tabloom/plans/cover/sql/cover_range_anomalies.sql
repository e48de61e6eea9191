SELECT feature, min_allowed, max_allowed, min(x) AS min_seen, max(x) AS max_seen,
       count(*) FILTER (x < min_allowed) AS rows_below, count(*) FILTER (x > max_allowed) AS rows_above,
       rows_below + rows_above > 0 AS anomaly
FROM (UNPIVOT forest_cover ON hillshade_9am, hillshade_noon, slope, cover_type INTO NAME feature VALUE x)
JOIN (VALUES ('hillshade_9am', 0, 255), ('hillshade_noon', 0, 255), ('slope', 0, 90), ('cover_type', 0, 6))
     AS allowed(feature, min_allowed, max_allowed) USING (feature)
GROUP BY feature, min_allowed, max_allowed
