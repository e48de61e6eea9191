WITH cells AS (
    SELECT * FROM {{listing_measures}} WHERE column_name IN ('price', 'bed', 'bath', 'acre_lot')
), days AS (
    SELECT day AS load_date, lag(day) OVER (ORDER BY day) AS reference_date
    FROM (SELECT DISTINCT day FROM cells)
    QUALIFY reference_date IS NOT NULL
), paired AS (
    SELECT load_date, reference_date, column_name, value, day = reference_date AS earlier,
           stddev_pop(if(earlier, value, NULL)) OVER (PARTITION BY load_date, column_name) AS deviation
    FROM days JOIN cells ON day IN (load_date, reference_date)
), shares AS (
    SELECT load_date, reference_date, column_name, value, max(deviation) AS deviation,
           count_if(earlier) / sum(count_if(earlier)) OVER pair AS p,
           count_if(NOT earlier) / sum(count_if(NOT earlier)) OVER pair AS q
    FROM paired
    GROUP BY load_date, reference_date, column_name, value
    WINDOW pair AS (PARTITION BY load_date, column_name)
), areas AS (
    SELECT *, (p + q) / 2 AS m, abs(sum(p - q) OVER rising) * (lead(value) OVER rising - value) AS area
    FROM shares
    WINDOW rising AS (PARTITION BY load_date, column_name ORDER BY value)
)
SELECT load_date, column_name, reference_date, if(count(*) > 5, 'wasserstein', 'jensen_shannon') AS method,
       if(count(*) > 5, sum(area) / greatest(max(deviation), 0.001),
          sqrt(abs(sum(p * ln(if(p = 0, 1, p / m)) + q * ln(if(q = 0, 1, q / m))) / 2))) AS score,
       score >= 0.1 AS drifted
FROM areas
GROUP BY load_date, column_name, reference_date
