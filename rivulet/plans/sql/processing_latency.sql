WITH u AS (
  SELECT 'user_activity' AS domain, * FROM (SELECT event_time, ingestion_time FROM activity_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1)
  UNION ALL SELECT 'orders', * FROM (SELECT event_time, ingestion_time FROM order_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1)
  UNION ALL SELECT 'payments', * FROM (SELECT event_time, ingestion_time FROM payment_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1)
  UNION ALL SELECT 'device_telemetry', * FROM (SELECT event_time, ingestion_time FROM telemetry_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1)),
d AS (SELECT domain, (epoch_us(ingestion_time) - epoch_us(event_time)) / 1000.0 AS delay_ms FROM u)
SELECT domain, count(*) AS events, avg(delay_ms) AS mean_ms, quantile_cont(delay_ms, 0.5) AS p50_ms, quantile_cont(delay_ms, 0.95) AS p95_ms,
       floor(max(delay_ms))::BIGINT AS max_ms
FROM d GROUP BY domain
