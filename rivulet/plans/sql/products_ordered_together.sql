with held as (
    select distinct order_id, item.sku as sku from (select order_id, unnest(items) as item from order_events) where item.sku is not null
), sold as (select sku, count(*) as orders from held group by sku)
select a.sku as sku_a, b.sku as sku_b, count(*) as orders_together, any_value(x.orders) as orders_a, any_value(y.orders) as orders_b,
    count(*)::double * (select count(distinct order_id) from held) / (any_value(x.orders)::double * any_value(y.orders)) as lift
from held a join held b on a.order_id = b.order_id and a.sku < b.sku
join sold x on x.sku = a.sku join sold y on y.sku = b.sku
group by a.sku, b.sku
