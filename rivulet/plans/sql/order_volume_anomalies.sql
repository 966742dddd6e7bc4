WITH e AS (SELECT * FROM order_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
w AS (SELECT order_currency, to_timestamp(floor(epoch(event_time) / 300) * 300) AS window_start, count(DISTINCT order_id) AS order_count FROM e GROUP BY ALL),
b AS (SELECT *, count(*) OVER p AS n, avg(order_count) OVER p AS m, stddev_samp(order_count) OVER p AS s
      FROM w WINDOW p AS (PARTITION BY order_currency ORDER BY window_start ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT order_currency, window_start, order_count,
       CASE WHEN n = 20 THEN m END AS baseline_mean, CASE WHEN n = 20 THEN s END AS baseline_stddev,
       CASE WHEN n = 20 AND s <> 0 THEN (order_count - m) / s END AS z_score,
       coalesce(abs(CASE WHEN n = 20 AND s <> 0 THEN (order_count - m) / s END) > 3, false) AS is_anomaly
FROM b
