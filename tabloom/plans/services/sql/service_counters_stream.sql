SELECT service, counter, if(counter = 'predictions', coalesce(label, ''), '') AS label,
       count(DISTINCT event_id) AS total
FROM service_events
JOIN (VALUES ('prediction', 'requests'), ('error', 'requests'), ('prediction', 'predictions'), ('error', 'errors'),
             ('model_load', 'model_loads'), ('refresh', 'refreshes')) AS counted(kind, counter) USING (kind)
GROUP BY ALL
