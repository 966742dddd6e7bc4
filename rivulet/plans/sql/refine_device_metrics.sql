WITH e AS (SELECT * FROM telemetry_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1)
SELECT e.event_id, e.device_id, e.event_time, e.metric_name, e.metric_value,
       CASE WHEN c.metric_name IS NOT NULL THEN c.metric_type ELSE e.metric_type END AS metric_type,
       CASE WHEN c.metric_name IS NOT NULL THEN c.metric_unit ELSE e.metric_unit END AS metric_unit,
       coalesce(e.severity, CASE WHEN e.metric_value IS NULL OR c.warning_threshold IS NULL OR c.critical_threshold IS NULL THEN NULL
         WHEN e.metric_value >= c.critical_threshold THEN 'critical' WHEN e.metric_value >= c.warning_threshold THEN 'warning' ELSE 'info' END) AS severity,
       coalesce(e.threshold_breached, coalesce(CASE WHEN e.metric_value IS NULL OR c.warning_threshold IS NULL OR c.critical_threshold IS NULL THEN NULL
         WHEN e.metric_value >= c.warning_threshold THEN true ELSE false END, false)) AS threshold_breached,
       e.app_version, e.region
FROM e LEFT JOIN metric_catalog c ON e.metric_name = c.metric_name
