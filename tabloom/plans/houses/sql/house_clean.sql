SELECT * REPLACE (lower(status) AS status), price::DOUBLE / house_size AS price_per_sqft
FROM houses
WHERE price > 0 AND house_size > 0
