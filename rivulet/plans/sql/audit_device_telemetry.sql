WITH d AS (
  SELECT t.*, c.metric_name AS c_name, c.metric_type AS c_type, c.metric_unit AS c_unit,
    CASE WHEN t.metric_value IS NULL OR c.warning_threshold IS NULL OR c.critical_threshold IS NULL THEN NULL
         WHEN t.metric_value >= c.critical_threshold THEN 'critical' WHEN t.metric_value >= c.warning_threshold THEN 'warning' ELSE 'info' END AS sev
  FROM telemetry_events t LEFT JOIN metric_catalog c ON t.metric_name = c.metric_name)
SELECT event_id, device_id, list_sort(list_filter([
  CASE WHEN metric_value < 0 THEN 'negative_value' END,
  CASE WHEN c_name IS NULL OR metric_type IS DISTINCT FROM c_type OR metric_unit IS DISTINCT FROM c_unit THEN 'catalog_mismatch' END,
  CASE WHEN severity IS DISTINCT FROM sev THEN 'severity_mismatch' END,
  CASE WHEN coalesce(threshold_breached, false) <> coalesce(sev IN ('warning', 'critical'), false) THEN 'breach_mismatch' END,
  CASE WHEN (platform IN ('android', 'ios') AND NOT (coalesce(device_type IN ('mobile', 'tablet'), false) AND coalesce(os_name = platform, false)))
         OR (platform = 'web' AND NOT (coalesce(device_type IN ('desktop', 'mobile', 'tablet'), false) AND coalesce(os_name IN ('windows', 'macos', 'linux'), false)))
         OR (platform = 'desktop' AND NOT (coalesce(device_type = 'desktop', false) AND coalesce(os_name IN ('windows', 'macos', 'linux'), false))) THEN 'platform_device_os' END,
  CASE WHEN platform IN ('web', 'desktop') AND network_type IS NOT NULL AND network_type NOT IN ('wifi', 'ethernet', 'offline') THEN 'network_type' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM d
