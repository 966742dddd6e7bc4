WITH e AS (SELECT * FROM order_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
p AS (SELECT order_id, order_status AS from_status,
             lead(order_status) OVER w AS to_status, event_time, lead(event_time) OVER w AS next_time,
             lead(event_id) OVER w AS next_id
      FROM e WINDOW w AS (PARTITION BY order_id ORDER BY event_time, ingestion_time, event_id))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
       avg((epoch(next_time) - epoch(event_time)) / 3600.0) AS mean_hours
FROM p WHERE next_id IS NOT NULL GROUP BY ALL
