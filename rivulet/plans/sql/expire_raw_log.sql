SELECT * FROM event_log WHERE log_time >= TIMESTAMPTZ '2026-03-12 00:00:00+00' - INTERVAL 604800000 MILLISECONDS
