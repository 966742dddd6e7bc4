WITH e AS (SELECT * FROM telemetry_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
w AS (SELECT device_id, metric_name, to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start, avg(metric_value) AS mean_value FROM e GROUP BY ALL),
b AS (SELECT *, count(*) OVER p AS n, avg(mean_value) OVER p AS m, stddev_samp(mean_value) OVER p AS s
      FROM w WINDOW p AS (PARTITION BY device_id, metric_name ORDER BY window_start ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT device_id, metric_name, window_start, mean_value,
       CASE WHEN n = 20 THEN m END AS baseline_mean, CASE WHEN n = 20 THEN s END AS baseline_stddev,
       CASE WHEN n = 20 AND s <> 0 THEN (mean_value - m) / s END AS z_score,
       coalesce(abs(CASE WHEN n = 20 AND s <> 0 THEN (mean_value - m) / s END) > 3, false) AS is_anomaly
FROM b
