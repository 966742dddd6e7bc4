SELECT t.event_id, t.metric_name, c.metric_type, c.metric_unit
FROM telemetry_events t LEFT JOIN metric_catalog c ON t.metric_name = c.metric_name
