SELECT event_id, coalesce(discount_amount, 0) AS discount_amount, coalesce(shipping_amount, 0) AS shipping_amount,
       coalesce(tax_amount, 0) AS tax_amount, net_amount,
       list_transform(items, lambda x: struct_pack(item_id := x.item_id, sku := x.sku, product_name := x.product_name,
         category := x.category, quantity := x.quantity, unit_price := x.unit_price,
         discount_amount := coalesce(x.discount_amount, 0::DECIMAL(18,2)))) AS items
FROM order_events
