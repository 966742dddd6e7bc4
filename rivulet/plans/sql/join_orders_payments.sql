WITH oe AS (SELECT * FROM order_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
pe AS (SELECT * FROM payment_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
o AS (
  SELECT order_id, arg_max(struct_pack(req := payment_required,
           net := coalesce(net_amount, greatest(
             coalesce(list_sum(list_transform(items, lambda x: coalesce(x.unit_price, 0) * coalesce(x.quantity, 0))), 0)
             - coalesce(list_sum(list_transform(items, lambda x: coalesce(x.discount_amount, 0))), 0)
             + CASE WHEN fulfilment_type IN ('pickup', 'digital') THEN 0 ELSE coalesce(shipping_amount, 0) END
             + coalesce(tax_amount, 0), 0))), (event_time, ingestion_time, event_id)) AS l
  FROM oe GROUP BY order_id),
p AS (SELECT payment_id, arg_max(struct_pack(order_id := order_id, amount := payment_amount), (event_time, ingestion_time, event_id)) AS l
      FROM pe GROUP BY payment_id),
po AS (SELECT l.order_id AS order_id, count(*) AS payments, sum(l.amount) AS paid_amount FROM p GROUP BY 1)
SELECT coalesce(o.order_id, po.order_id) AS order_id, o.order_id IS NOT NULL AS has_order, o.l.net AS order_net_amount,
       coalesce(po.payments, 0) AS payments, po.paid_amount,
       CASE WHEN o.order_id IS NULL THEN 'orphan_payment'
            WHEN coalesce(po.payments, 0) = 0 AND o.l.req THEN 'unpaid'
            WHEN coalesce(po.payments, 0) = 0 THEN 'not_required'
            WHEN po.paid_amount IS DISTINCT FROM o.l.net THEN 'amount_mismatch' ELSE 'matched' END AS status
FROM o FULL OUTER JOIN po ON o.order_id = po.order_id
