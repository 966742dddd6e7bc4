WITH t AS (
  SELECT event_id, order_id, fulfilment_type, shipping_amount, tax_amount,
         CASE WHEN len(list_filter(items, lambda x: x.unit_price IS NULL OR x.quantity IS NULL)) > 0 THEN NULL
              ELSE coalesce(list_sum(list_transform(items, lambda x: x.unit_price * x.quantity)), 0) END AS gross,
         coalesce(list_sum(list_transform(items, lambda x: coalesce(x.discount_amount, 0))), 0) AS discount,
         coalesce(list_sum(list_transform(items, lambda x: x.quantity)), 0) AS item_count
  FROM order_events
)
SELECT event_id, order_id, gross AS gross_amount, discount AS discount_amount,
       CASE WHEN fulfilment_type IN ('pickup', 'digital') THEN 0 ELSE coalesce(shipping_amount, 0) END AS shipping_amount,
       coalesce(tax_amount, 0) AS tax_amount,
       greatest(gross - discount + CASE WHEN fulfilment_type IN ('pickup', 'digital') THEN 0 ELSE coalesce(shipping_amount, 0) END
                + coalesce(tax_amount, 0), 0) AS net_amount,
       item_count
FROM t
