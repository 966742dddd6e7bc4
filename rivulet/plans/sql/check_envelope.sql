WITH u AS (
  SELECT event_id, event_type, producer_version, source_system, partition_key, trace_id, event_time, ingestion_time, schema_version FROM activity_events
  UNION ALL SELECT event_id, event_type, producer_version, source_system, partition_key, trace_id, event_time, ingestion_time, schema_version FROM order_events
  UNION ALL SELECT event_id, event_type, producer_version, source_system, partition_key, trace_id, event_time, ingestion_time, schema_version FROM payment_events
  UNION ALL SELECT event_id, event_type, producer_version, source_system, partition_key, trace_id, event_time, ingestion_time, schema_version FROM telemetry_events)
SELECT event_id, event_type,
  coalesce(event_id IS NOT NULL AND NOT regexp_full_match(event_id, '[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}\x{180E}\x{200B}]*')
  AND event_type IS NOT NULL AND NOT regexp_full_match(event_type, '[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]*')
  AND producer_version IS NOT NULL AND NOT regexp_full_match(producer_version, '[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]*')
  AND source_system IS NOT NULL AND NOT regexp_full_match(source_system, '[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]*')
  AND partition_key IS NOT NULL AND NOT regexp_full_match(partition_key, '[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]*')
  AND trace_id IS NOT NULL AND NOT regexp_full_match(trace_id, '[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]*')
  AND event_time IS NOT NULL AND ingestion_time IS NOT NULL AND schema_version IS NOT NULL AND schema_version > 0, false) AS envelope_valid
FROM u
