-- One row per encounter and column, with the value as text and the set that the encounter belongs to.
WITH placed AS (
    SELECT id AS row_id, COLUMNS(*)::VARCHAR,
           CASE WHEN race = 'Asian' THEN 'serving'
                WHEN row_number() OVER (cohort ORDER BY md5('42:' || id)) <= ceil(count(*) OVER cohort / 4) THEN 'eval'
                ELSE 'train' END AS side
    FROM encounters
    WINDOW cohort AS (PARTITION BY race IS NOT DISTINCT FROM 'Asian')
)
SELECT row_id, side, column_name AS feature, column_type = 'VARCHAR' AS is_text, value
FROM placed UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, side))))
JOIN (DESCRIBE encounters) USING (column_name)
