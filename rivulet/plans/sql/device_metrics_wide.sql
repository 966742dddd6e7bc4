WITH e AS (SELECT * FROM telemetry_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1)
SELECT device_id, to_timestamp(floor(epoch(event_time) / 60) * 60) AS minute,
  avg(metric_value) FILTER (WHERE metric_name = 'cpu_usage_pct') AS cpu_usage_pct,
  avg(metric_value) FILTER (WHERE metric_name = 'memory_usage_mb') AS memory_usage_mb,
  avg(metric_value) FILTER (WHERE metric_name = 'battery_level_pct') AS battery_level_pct,
  avg(metric_value) FILTER (WHERE metric_name = 'network_latency_ms') AS network_latency_ms,
  avg(metric_value) FILTER (WHERE metric_name = 'app_launch_time_ms') AS app_launch_time_ms,
  avg(metric_value) FILTER (WHERE metric_name = 'frame_drop_count') AS frame_drop_count,
  avg(metric_value) FILTER (WHERE metric_name = 'crash_count') AS crash_count,
  avg(metric_value) FILTER (WHERE metric_name = 'api_error_count') AS api_error_count,
  avg(metric_value) FILTER (WHERE metric_name = 'disk_usage_pct') AS disk_usage_pct,
  avg(metric_value) FILTER (WHERE metric_name = 'temperature_c') AS temperature_c
FROM e WHERE metric_name IN ('cpu_usage_pct', 'memory_usage_mb', 'battery_level_pct', 'network_latency_ms', 'app_launch_time_ms',
  'frame_drop_count', 'crash_count', 'api_error_count', 'disk_usage_pct', 'temperature_c')
GROUP BY ALL
