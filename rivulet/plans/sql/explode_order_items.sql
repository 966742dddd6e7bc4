WITH l AS (
  SELECT event_id, order_id, unnest(range(len(items))) AS position, unnest(items) AS x FROM order_events)
SELECT event_id, order_id, position::INTEGER AS position, x.item_id, x.sku, x.quantity, x.unit_price,
       coalesce(x.discount_amount, 0) AS line_discount, x.unit_price * x.quantity AS line_gross,
       x.unit_price * x.quantity - coalesce(x.discount_amount, 0) AS line_net
FROM l
