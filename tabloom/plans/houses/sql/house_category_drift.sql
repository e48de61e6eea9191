WITH counts AS (
    SELECT column_name, count(*) FILTER (data_origin = 'teacher') AS trusted,
           count(*) FILTER (data_origin != 'teacher') AS other
    FROM (UNPIVOT {{house_clean}} ON brokered_by, status, street, city, state, zip_code
          INTO NAME column_name VALUE value)
    GROUP BY column_name, value
), shares AS (
    SELECT column_name, trusted / nullif(sum(trusted) OVER (PARTITION BY column_name), 0) AS p,
           other / nullif(sum(other) OVER (PARTITION BY column_name), 0) AS q, (p + q) / 2 AS m
    FROM counts
)
SELECT column_name, count(*) AS categories,
       sqrt(abs(sum(p * ln(if(p = 0, 1, p / m)) + q * ln(if(q = 0, 1, q / m))) / 2)) AS score,
       score >= 0.1 AS drifted
FROM shares
GROUP BY column_name
