SELECT * EXCLUDE (dataset)
FROM encounters
WHERE dataset = 'raw'
QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY id) = 1
