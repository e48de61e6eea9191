WITH shares AS (
    SELECT comparison, feature, threshold,
           count(value) FILTER (side = 'train') AS ours, count(value) FILTER (side = other) AS theirs,
           ours / nullif(sum(ours) OVER checked, 0) - theirs / nullif(sum(theirs) OVER checked, 0) AS gap
    FROM {{encounter_cells}},
         (VALUES ('skew', 'serving', 0.01::DOUBLE), ('drift', 'eval', 0.001)) AS checks(comparison, other, threshold)
    WHERE is_text AND feature != 'dataset' AND NOT (comparison = 'skew' AND feature = 'diabetesmed')
    GROUP BY comparison, feature, threshold, value
    WINDOW checked AS (PARTITION BY comparison, feature)
)
SELECT comparison, feature, max(abs(gap)) AS distance, threshold,
       coalesce(round(distance, 9) > threshold, false) AS exceeded
FROM shares
GROUP BY comparison, feature, threshold
