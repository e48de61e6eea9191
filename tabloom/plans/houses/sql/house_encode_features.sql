WITH listings AS (
    SELECT *, if(row_number() OVER (ORDER BY md5('42:' || id)) <= ceil(count(*) OVER () / 5), 'test', 'train') AS split
    FROM {{house_clean}}
), cells AS (
    SELECT id, split, unnest([brokered_by, status, street, city, state, zip_code]) AS value, unnest(range(6)) AS place
    FROM listings
), vocabulary AS (
    SELECT place, value, 3 + row_number() OVER (ORDER BY place, value) AS slot
    FROM (SELECT DISTINCT place, value FROM cells WHERE split = 'train')
), active AS (
    SELECT id, list(slot ORDER BY slot) AS slots FROM cells JOIN vocabulary USING (place, value) GROUP BY id
), numbers AS (
    SELECT id, split, name, (x - avg(x) FILTER (split = 'train') OVER feature)
           / coalesce(nullif(stddev_pop(x) FILTER (split = 'train') OVER feature, 0), 1) AS scaled
    FROM (UNPIVOT (SELECT id, split, COLUMNS(['bed', 'bath', 'acre_lot', 'house_size'])::DOUBLE FROM listings)
          ON bed, bath, acre_lot, house_size INTO NAME name VALUE x)
    WINDOW feature AS (PARTITION BY name)
)
SELECT id, split, max(scaled) FILTER (name = 'bed') AS num__bed, max(scaled) FILTER (name = 'bath') AS num__bath,
       max(scaled) FILTER (name = 'acre_lot') AS num__acre_lot,
       max(scaled) FILTER (name = 'house_size') AS num__house_size,
       coalesce(any_value(slots), []) AS slots, 4 + (SELECT count(*) FROM vocabulary) AS width
FROM numbers LEFT JOIN active USING (id)
GROUP BY id, split
