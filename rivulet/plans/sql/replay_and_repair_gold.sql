WITH e AS (SELECT * FROM order_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
w AS (SELECT *, to_timestamp(floor(epoch(event_time) / 300) * 300) AS ws FROM e)
SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, order_currency, count(*) AS event_count, count(DISTINCT order_id) AS order_count,
       sum(order_amount) AS gross_amount, sum(discount_amount) AS discount_amount, sum(net_amount) AS net_amount, sum(item_count) AS item_count,
       count(*) FILTER (WHERE order_status = 'cancelled') AS cancelled_count
FROM w WHERE ws >= TIMESTAMPTZ '2026-03-04 00:00:00+00' AND ws < TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY ALL
