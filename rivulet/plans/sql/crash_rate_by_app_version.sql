WITH e AS (SELECT * FROM telemetry_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
d AS (SELECT app_version, device_id, bool_or(metric_name = 'crash_count' AND metric_value > 0) AS crashed,
             sum(metric_value) FILTER (WHERE metric_name = 'crash_count' AND metric_value > 0) AS crashes FROM e GROUP BY ALL)
SELECT app_version, count(*) AS devices, count(*) FILTER (WHERE crashed) AS crash_devices, coalesce(sum(crashes), 0) AS crash_total,
       1 - count(*) FILTER (WHERE crashed) / count(*) AS crash_free_rate
FROM d GROUP BY app_version
