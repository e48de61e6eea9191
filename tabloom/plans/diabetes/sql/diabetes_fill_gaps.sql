WITH kept AS (
    SELECT if(COLUMNS(*)::VARCHAR IN ('?', '', 'None', 'NULL'), NULL, COLUMNS(*)) AS '\0',
           row_number() OVER (ORDER BY md5('42:' || id)) > ceil(count(*) OVER () / 5) AS trains
    FROM (SELECT * EXCLUDE (encounter_id, patient_nbr, readmitted) FROM {{unique_encounters}})
), numbers AS (
    SELECT id, if(trains, 'train', 'test') AS split,
           coalesce(COLUMNS('^(num|time_in).*|.*_id$'), if(
               bool_or(trains AND COLUMNS('^(num|time_in).*|.*_id$') IS NULL) OVER (),
               avg(if(trains, COLUMNS('^(num|time_in).*|.*_id$'), NULL)) OVER (), NULL)) AS '\0'
    FROM kept
), counted AS (
    SELECT id, trains, struct_pack(
               rarity := -count(if(trains, COLUMNS(* EXCLUDE (id, trains)), NULL))
                         OVER (PARTITION BY COLUMNS(* EXCLUDE (id, trains))),
               word := COLUMNS(* EXCLUDE (id, trains))) AS '\0'
    FROM (SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^(num|time_in)|_id$')) FROM kept)
), words AS (
    SELECT id, coalesce(COLUMNS(* EXCLUDE (id, trains))['word'], if(
               bool_or(trains AND COLUMNS(* EXCLUDE (id, trains))['word'] IS NULL) OVER ()
               AND min(COLUMNS(* EXCLUDE (id, trains))['rarity']) OVER () < 0,
               (min(COLUMNS(* EXCLUDE (id, trains))) OVER ())['word'], NULL)) AS '\0'
    FROM counted
)
SELECT * FROM numbers JOIN words USING (id)
