WITH oe AS (SELECT * FROM order_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
pe AS (SELECT * FROM payment_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
o AS (
  SELECT order_id, min(event_time) AS first_time, arg_max(struct_pack(req := payment_required, currency := order_currency,
           net := coalesce(net_amount, greatest(
             coalesce(list_sum(list_transform(items, lambda x: coalesce(x.unit_price, 0) * coalesce(x.quantity, 0))), 0)
             - coalesce(list_sum(list_transform(items, lambda x: coalesce(x.discount_amount, 0))), 0)
             + CASE WHEN fulfilment_type IN ('pickup', 'digital') THEN 0 ELSE coalesce(shipping_amount, 0) END
             + coalesce(tax_amount, 0), 0))), (event_time, ingestion_time, event_id)) AS l
  FROM oe GROUP BY order_id),
p AS (SELECT payment_id, arg_max(struct_pack(order_id := order_id, amount := payment_amount), (event_time, ingestion_time, event_id)) AS l
      FROM pe GROUP BY payment_id),
po AS (SELECT l.order_id AS order_id, count(*) AS payments, sum(l.amount) AS paid_amount FROM p GROUP BY 1),
j AS (SELECT CAST(o.first_time AS DATE) AS day, upper(trim(o.l.currency)) AS currency, o.l.net AS net, o.l.req AS req, po.payments, po.paid_amount
      FROM o LEFT JOIN po USING (order_id))
SELECT day, currency, count(*) AS orders, coalesce(sum(net), 0) AS order_net, coalesce(sum(paid_amount), 0) AS paid,
       count(*) FILTER (WHERE coalesce(payments, 0) = 0 AND req) AS unpaid_orders,
       count(*) FILTER (WHERE paid_amount IS NOT NULL AND paid_amount IS DISTINCT FROM net) AS mismatched_orders,
       coalesce(sum(net), 0) - coalesce(sum(paid_amount), 0) AS difference
FROM j GROUP BY ALL
