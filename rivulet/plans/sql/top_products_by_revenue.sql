WITH e AS (SELECT * FROM order_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
o AS (SELECT order_id, arg_max(struct_pack(status := order_status, currency := order_currency, items := items), (event_time, ingestion_time, event_id)) AS l
      FROM e GROUP BY order_id),
r AS (SELECT order_id, upper(trim(l.currency)) AS currency, unnest(l.items) AS x FROM o
      WHERE coalesce(l.status NOT IN ('cancelled', 'returned', 'failed'), true)),
s AS (SELECT currency, x.sku AS sku, sum(x.unit_price * x.quantity - coalesce(x.discount_amount, 0)) AS revenue, sum(x.quantity) AS units,
             count(DISTINCT order_id) AS orders FROM r GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY currency ORDER BY revenue DESC, sku ASC) AS rank FROM s)
SELECT currency, rank::INTEGER AS rank, sku, revenue, units, orders FROM k WHERE rank <= 10
