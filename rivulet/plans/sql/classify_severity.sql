WITH s AS (
  SELECT t.event_id, t.metric_name, t.metric_value,
         CASE WHEN t.metric_value IS NULL OR c.warning_threshold IS NULL OR c.critical_threshold IS NULL THEN NULL
              WHEN t.metric_value >= c.critical_threshold THEN 'critical'
              WHEN t.metric_value >= c.warning_threshold THEN 'warning' ELSE 'info' END AS severity
  FROM telemetry_events t LEFT JOIN metric_catalog c ON t.metric_name = c.metric_name)
SELECT *, coalesce(severity IN ('warning', 'critical'), false) AS threshold_breached FROM s
