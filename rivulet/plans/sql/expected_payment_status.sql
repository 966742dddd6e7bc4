WITH a AS (
  SELECT event_id, order_status, payment_status,
         CASE WHEN payment_required THEN
           CASE order_status WHEN 'created' THEN ['pending'] WHEN 'submitted' THEN ['pending']
             WHEN 'confirmed' THEN ['authorised'] WHEN 'packed' THEN ['captured'] WHEN 'shipped' THEN ['captured']
             WHEN 'delivered' THEN ['captured'] WHEN 'cancelled' THEN ['failed', 'refunded']
             WHEN 'returned' THEN ['refunded'] WHEN 'failed' THEN ['failed'] END
         END AS allowed
  FROM order_events)
SELECT *, CASE WHEN allowed IS NOT NULL THEN coalesce(list_contains(allowed, payment_status), false) END AS status_ok FROM a
