-- One row per clean listing and numeric column.
UNPIVOT (
    SELECT status, state, loaded_at, (loaded_at AT TIME ZONE 'UTC')::DATE AS day,
           COLUMNS(['price', 'bed', 'bath', 'acre_lot', 'house_size', 'price_per_sqft'])::DOUBLE
    FROM {{house_clean}}
) ON price, bed, bath, acre_lot, house_size, price_per_sqft INTO NAME column_name VALUE value
