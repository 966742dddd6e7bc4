WITH d AS (
  SELECT *,
    CASE WHEN payment_status IN ('refunded', 'chargeback') THEN payment_amount WHEN coalesce(is_refund, false) THEN payment_amount
         WHEN payment_status IN ('authorised', 'captured', 'settled') THEN payment_amount END AS a_auth,
    CASE WHEN payment_status IN ('refunded', 'chargeback') THEN payment_amount WHEN coalesce(is_refund, false) THEN NULL
         WHEN payment_status IN ('captured', 'settled') THEN payment_amount END AS a_cap,
    CASE WHEN payment_status IN ('refunded', 'chargeback') THEN payment_amount WHEN coalesce(is_refund, false) THEN payment_amount END AS a_ref,
    coalesce(payment_method = 'cash', false) AS is_cash
  FROM payment_events)
SELECT event_id, payment_id, order_id, list_sort(list_filter([
  CASE WHEN authorised_amount IS DISTINCT FROM a_auth OR captured_amount IS DISTINCT FROM a_cap OR refunded_amount IS DISTINCT FROM a_ref THEN 'amounts_mismatch' END,
  CASE WHEN is_refund AND NOT coalesce(payment_status IN ('refunded', 'chargeback'), false) THEN 'refund_status' END,
  CASE WHEN (failure_reason IS NOT NULL) <> coalesce(payment_status = 'failed', false) THEN 'failure_reason_presence' END,
  CASE WHEN payment_attempt > 1 AND NOT coalesce(payment_status = 'failed', false) THEN 'attempt_without_failure' END,
  CASE WHEN (installments IS NOT NULL) <> coalesce(payment_method = 'credit_card', false) THEN 'installments_presence' END,
  CASE WHEN (card_brand IS NOT NULL) <> coalesce(payment_method IN ('credit_card', 'debit_card'), false) THEN 'card_brand_presence' END,
  CASE WHEN (settlement_date IS NOT NULL) <> coalesce(payment_status IN ('settled', 'refunded', 'chargeback'), false) THEN 'settlement_presence' END,
  CASE WHEN settlement_date IS NOT NULL AND NOT (settlement_date - CAST(event_time AS DATE) BETWEEN 0 AND 2) THEN 'settlement_range' END,
  CASE WHEN (payment_provider IS NULL) <> is_cash OR (gateway_transaction_id IS NULL) <> is_cash THEN 'provider_presence' END,
  CASE WHEN channel IN ('web', 'mobile_app', 'call_center', 'partner_api', 'in_store') AND NOT coalesce(
         (channel = 'web' AND platform = 'web') OR (channel = 'mobile_app' AND platform IN ('android', 'ios'))
         OR (channel IN ('call_center', 'partner_api') AND platform = 'backend_api') OR (channel = 'in_store' AND platform = 'pos'), false) THEN 'channel_platform' END,
  CASE WHEN channel = 'in_store' AND NOT coalesce(payment_method IN ('cash', 'debit_card', 'credit_card', 'pix'), false) THEN 'in_store_method' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM d
