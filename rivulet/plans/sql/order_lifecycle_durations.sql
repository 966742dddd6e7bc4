WITH e AS (SELECT * FROM order_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
o AS (SELECT order_id, arg_min(struct_pack(m := merchant_id), (event_time, ingestion_time, event_id)).m AS merchant_id, min(event_time) AS created_at,
             min(event_time) FILTER (WHERE order_status = 'delivered') AS delivered_at, count(*) AS status_events
      FROM e GROUP BY order_id)
SELECT order_id, merchant_id, created_at, delivered_at, (epoch(delivered_at) - epoch(created_at)) / 3600.0 AS hours_to_deliver, status_events
FROM o WHERE delivered_at IS NOT NULL
