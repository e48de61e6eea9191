SELECT id, row_number() OVER (ORDER BY loaded_at, id)::INTEGER AS position,
       loaded_at, status, price, house_size, city, state, data_origin
FROM houses
WHERE price > 0 AND house_size > 0
QUALIFY position <= 5000
