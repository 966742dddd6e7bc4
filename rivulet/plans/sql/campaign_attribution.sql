with silver_orders as (
WITH e AS (SELECT * FROM order_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
o AS (SELECT order_id, arg_max(struct_pack(order_status := order_status, user_id := user_id, merchant_id := merchant_id,
               order_currency := order_currency, payment_status := payment_status,
               net := coalesce(net_amount, greatest(
                 coalesce(list_sum(list_transform(items, lambda x: coalesce(x.unit_price, 0) * coalesce(x.quantity, 0))), 0)
                 - coalesce(list_sum(list_transform(items, lambda x: coalesce(x.discount_amount, 0))), 0)
                 + CASE WHEN fulfilment_type IN ('pickup', 'digital') THEN 0 ELSE coalesce(shipping_amount, 0) END
                 + coalesce(tax_amount, 0), 0))), (event_time, ingestion_time, event_id)) AS l,
             min(event_time) AS first_event_time, max(event_time) AS last_event_time, count(*) AS event_count
      FROM e GROUP BY order_id)
SELECT order_id, l.order_status, l.user_id, l.merchant_id, l.order_currency, l.payment_status, l.net AS net_amount,
       first_event_time, last_event_time, event_count FROM o
), credited as (
    select o.*, (select a.campaign_id from activity_events a
        where a.user_id = o.user_id and a.campaign_id is not null and a.event_time <= o.first_event_time
        order by a.event_time desc, a.campaign_id limit 1) as campaign_id
    from silver_orders o
    where coalesce(o.order_status, '') not in ('cancelled', 'returned', 'failed')
)
select campaign_id, order_currency, count(*) as orders, count(distinct user_id) as buyers, cast(sum(net_amount) as decimal(28, 2)) as net_revenue
from credited group by campaign_id, order_currency
