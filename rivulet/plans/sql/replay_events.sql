SELECT * FROM event_log WHERE topic IN ('events.orders.v1', 'events.payments.v1')
  AND log_time >= TIMESTAMPTZ '2026-03-05 00:00:00+00' AND log_time < TIMESTAMPTZ '2026-03-06 00:00:00+00'
