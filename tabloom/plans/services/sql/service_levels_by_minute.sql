SELECT service, date_trunc('minute', ts) AS window_start, count(*) AS requests,
       count(*) FILTER (kind = 'error') AS errors, requests / 60 AS rate_per_s, errors / requests AS error_ratio,
       quantile_cont(latency, 0.5) AS p50, quantile_cont(latency, 0.95) AS p95, quantile_cont(latency, 0.99) AS p99,
       coalesce(p95 > 2, false) AS latency_alert, error_ratio > 0.01 AS error_alert, rate_per_s < 10 AS throughput_alert
FROM {{unique_requests}}
GROUP BY service, window_start
