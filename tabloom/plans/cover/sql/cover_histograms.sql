WITH cells AS (
    SELECT feature, x::BIGINT AS x FROM {{plot_measures}}
), sorted AS (
    SELECT feature, list(x ORDER BY x) AS xs FROM cells GROUP BY feature
), edges AS (
    -- Ten times each boundary, which keeps the arithmetic in integers.
    SELECT feature, kind, step::INTEGER AS bucket,
           if(kind = 'quantile', 10 * xs[greatest((step * len(xs) + 9) // 10, 1)],
              10 * xs[1] + step * (xs[-1] - xs[1])) AS tenfold
    FROM sorted, range(11) AS steps(step), (VALUES ('equal_width'), ('quantile')) AS kinds(kind)
), buckets AS (
    SELECT *, lag(tenfold) OVER (PARTITION BY feature, kind ORDER BY bucket) AS tenfold_low
    FROM edges
    QUALIFY bucket > 0
)
SELECT feature, kind, bucket, tenfold_low / 10 AS low, tenfold / 10 AS high,
       count(*) FILTER (10 * x >= tenfold_low AND (10 * x < tenfold OR bucket = 10)) AS row_count
FROM buckets JOIN cells USING (feature)
GROUP BY feature, kind, bucket, tenfold_low, tenfold
