SELECT coalesce(sum(copies), 0)::BIGINT AS total_rows, count(*) AS distinct_keys,
       count(*) FILTER (copies > 1) AS repeated_keys, total_rows - distinct_keys AS duplicate_rows
FROM (SELECT count(*) AS copies FROM encounters WHERE dataset = 'raw' GROUP BY encounter_id)
