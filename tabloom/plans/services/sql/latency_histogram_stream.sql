SELECT service, bucket::INTEGER AS bucket, upper_bound,
       count(*) FILTER (upper_bound IS NULL OR latency <= upper_bound) AS cumulative_count,
       count(*) AS observations, sum(latency) AS latency_sum
FROM {{unique_requests}},
     unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10, NULL]::DOUBLE[])
     WITH ORDINALITY AS bounds(upper_bound, bucket)
WHERE latency IS NOT NULL
GROUP BY service, bucket, upper_bound
