SELECT event_id, payment_status, is_refund,
  CASE WHEN payment_status IN ('refunded', 'chargeback') THEN payment_amount WHEN coalesce(is_refund, false) THEN payment_amount
       WHEN payment_status IN ('authorised', 'captured', 'settled') THEN payment_amount END AS authorised_amount,
  CASE WHEN payment_status IN ('refunded', 'chargeback') THEN payment_amount WHEN coalesce(is_refund, false) THEN NULL
       WHEN payment_status IN ('captured', 'settled') THEN payment_amount END AS captured_amount,
  CASE WHEN payment_status IN ('refunded', 'chargeback') THEN payment_amount WHEN coalesce(is_refund, false) THEN payment_amount END AS refunded_amount
FROM payment_events
