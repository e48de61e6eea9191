SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INTEGER AS rank,
       value, count(*) AS row_count, count(*) / (SELECT count(*) FROM houses) AS share,
       count(*) OVER (PARTITION BY column_name) AS distinct_values
FROM (UNPIVOT houses ON brokered_by, status, street, city, state, zip_code INTO NAME column_name VALUE value)
GROUP BY column_name, value
QUALIFY rank <= 20
