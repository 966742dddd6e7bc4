WITH e AS (SELECT * FROM order_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
o AS (
  SELECT order_id, min(event_time) AS first_time,
         arg_max(struct_pack(status := order_status, user_id := user_id, currency := order_currency,
           net := coalesce(net_amount, greatest(
             coalesce(list_sum(list_transform(items, lambda x: coalesce(x.unit_price, 0) * coalesce(x.quantity, 0))), 0)
             - coalesce(list_sum(list_transform(items, lambda x: coalesce(x.discount_amount, 0))), 0)
             + CASE WHEN fulfilment_type IN ('pickup', 'digital') THEN 0 ELSE coalesce(shipping_amount, 0) END
             + coalesce(tax_amount, 0), 0))),
           (event_time, ingestion_time, event_id)) AS l
  FROM e GROUP BY order_id),
d AS (
  SELECT CAST(first_time AS DATE) AS day, upper(trim(l.currency)) AS currency, count(*) AS orders,
         count(DISTINCT l.user_id) AS buyers,
         count(*) FILTER (WHERE coalesce(l.status NOT IN ('cancelled', 'returned', 'failed'), true)) AS revenue_orders,
         coalesce(sum(l.net) FILTER (WHERE coalesce(l.status NOT IN ('cancelled', 'returned', 'failed'), true)), 0) AS net_revenue
  FROM o GROUP BY ALL)
SELECT day, currency, orders, buyers, revenue_orders, net_revenue,
       CASE WHEN revenue_orders > 0 THEN net_revenue / revenue_orders END AS mean_order_value,
       net_revenue - lag(net_revenue) OVER (PARTITION BY currency ORDER BY day) AS change_vs_previous,
       sum(net_revenue) OVER (PARTITION BY currency ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_net_revenue
FROM d
