WITH d AS (
  SELECT *,
    CASE WHEN len(list_filter(items, lambda x: x.unit_price IS NULL OR x.quantity IS NULL)) > 0 THEN NULL
         ELSE coalesce(list_sum(list_transform(items, lambda x: x.unit_price * x.quantity)), 0) END AS gross,
    greatest(coalesce(list_sum(list_transform(items, lambda x: coalesce(x.unit_price, 0) * coalesce(x.quantity, 0))), 0)
      - coalesce(list_sum(list_transform(items, lambda x: coalesce(x.discount_amount, 0))), 0)
      + CASE WHEN fulfilment_type IN ('pickup', 'digital') THEN 0 ELSE coalesce(shipping_amount, 0) END + coalesce(tax_amount, 0), 0) AS expected_net,
    CASE WHEN len(list_filter(items, lambda x: x.quantity IS NULL)) > 0 THEN NULL ELSE coalesce(list_sum(list_transform(items, lambda x: x.quantity)), 0) END AS qty,
    CASE order_status WHEN 'created' THEN ['pending'] WHEN 'submitted' THEN ['pending'] WHEN 'confirmed' THEN ['authorised']
      WHEN 'packed' THEN ['captured'] WHEN 'shipped' THEN ['captured'] WHEN 'delivered' THEN ['captured']
      WHEN 'cancelled' THEN ['failed', 'refunded'] WHEN 'returned' THEN ['refunded'] WHEN 'failed' THEN ['failed'] END AS allowed
  FROM order_events)
SELECT event_id, order_id, list_sort(list_filter([
  CASE WHEN order_amount IS DISTINCT FROM gross OR (net_amount IS NOT NULL AND net_amount IS DISTINCT FROM expected_net) THEN 'totals_mismatch' END,
  CASE WHEN item_count IS DISTINCT FROM qty THEN 'item_count_mismatch' END,
  CASE WHEN len(items) = 0 THEN 'no_items' END,
  CASE WHEN (payment_required = true AND NOT coalesce(list_contains(allowed, payment_status), false))
         OR (payment_required = false AND payment_status IS NOT NULL) THEN 'payment_status_mismatch' END,
  CASE WHEN payment_required = false AND NOT coalesce(fulfilment_type = 'digital', false) THEN 'payment_skipped' END,
  CASE WHEN (payment_method IS NULL AND payment_required = true) OR (payment_method IS NOT NULL AND payment_required = false) THEN 'method_presence' END,
  CASE WHEN channel IN ('web', 'mobile_app', 'call_center', 'partner_api', 'in_store') AND NOT coalesce(
         (channel = 'web' AND platform = 'web') OR (channel = 'mobile_app' AND platform IN ('android', 'ios'))
         OR (channel IN ('call_center', 'partner_api') AND platform = 'backend_api') OR (channel = 'in_store' AND platform = 'pos'), false) THEN 'channel_platform' END,
  CASE WHEN channel = 'in_store' AND NOT coalesce(payment_method IN ('cash', 'debit_card', 'credit_card', 'pix'), false) THEN 'in_store_method' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM d
