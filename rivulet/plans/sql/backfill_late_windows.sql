WITH r AS (SELECT *, max(event_time) OVER (ORDER BY ingestion_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM order_events),
f AS (SELECT *, coalesce(epoch(prev_max) - epoch(event_time) > 5, false) AS is_late FROM r),
l AS (SELECT *, bool_or(is_late) OVER (PARTITION BY event_id) AS late_id FROM f),
e AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
w AS (SELECT to_timestamp(floor(epoch(event_time) / 300) * 300) AS window_start, to_timestamp(floor(epoch(event_time) / 300) * 300 + 300) AS window_end,
             order_currency, count(*) AS event_count, count(DISTINCT order_id) AS order_count, count(*) FILTER (WHERE late_id) AS late_count,
             sum(order_amount) AS gross_amount, sum(net_amount) AS net_amount
      FROM e GROUP BY ALL)
SELECT * FROM w WHERE late_count > 0
