SELECT topic, "partition", "offset", 'EVENT_RECEIVED: ' || decode(value) AS line FROM event_log WHERE value IS NOT NULL
