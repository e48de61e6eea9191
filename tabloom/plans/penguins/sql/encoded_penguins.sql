-- Labelled penguins with their split, their indicators and each measurement under both scalings.
WITH labelled AS (
    SELECT id, species,
           if(row_number() OVER (ORDER BY md5('0:' || id)) <= ceil(count(*) OVER () / 5), 'test', 'train') AS split
    FROM penguins
    WHERE species NOT IN ('', 'NA', '.')
), cells AS (
    SELECT *, avg(x) FILTER (split = 'train') OVER (PARTITION BY column_name) AS mean, coalesce(x, mean) AS filled,
           if(split = 'train', filled, NULL) AS seen
    FROM labelled JOIN {{penguin_cells}} USING (id)
), numbers AS (
    SELECT id, column_name, (filled - mean) / coalesce(nullif(stddev_pop(seen) OVER own, 0), 1) AS standard,
           (filled - min(seen) OVER own) / coalesce(nullif(max(seen) OVER own - min(seen) OVER own, 0), 1) AS ranged
    FROM cells
    WHERE column_name NOT IN ('species', 'island', 'sex')
    WINDOW own AS (PARTITION BY column_name)
), vocabulary AS (
    SELECT column_name, word AS known,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, word) = 1 AS commonest
    FROM cells
    WHERE column_name IN ('island', 'sex') AND split = 'train' AND word IS NOT NULL
    GROUP BY column_name, word
), active AS (
    SELECT id, list('cat__' || column_name || '__' || known ORDER BY column_name) AS names
    FROM cells JOIN vocabulary USING (column_name)
    WHERE coalesce(word = known, commonest)
    GROUP BY id
)
SELECT id, split, species, coalesce(any_value(names), []) AS indicators,
       map_from_entries(list((column_name, standard))) AS standard,
       map_from_entries(list((column_name, ranged))) AS ranged
FROM labelled JOIN numbers USING (id) LEFT JOIN active USING (id)
GROUP BY id, split, species
