WITH e AS (SELECT * FROM payment_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time, event_time, trace_id, source_system, producer_version,
           authorised_amount, captured_amount, payment_status) = 1),
p AS (SELECT payment_id, arg_max(struct_pack(order_id := order_id, payment_status := payment_status, payment_method := payment_method,
               currency := currency, payment_amount := payment_amount,
               net_captured := coalesce(captured_amount, 0) - coalesce(refunded_amount, 0)), (event_time, ingestion_time, event_id)) AS l,
             max(coalesce(payment_attempt, 1)) AS max_attempt, min(event_time) AS first_event_time, max(event_time) AS last_event_time, count(*) AS event_count
      FROM e GROUP BY payment_id)
SELECT payment_id, l.order_id, l.payment_status, l.payment_method, l.currency, l.payment_amount, max_attempt, l.net_captured,
       first_event_time, last_event_time, event_count FROM p
