SELECT DISTINCT event_id, ts, service, kind, if(isfinite(latency_s), latency_s, NULL) AS latency
FROM service_events
WHERE kind IN ('prediction', 'error')
