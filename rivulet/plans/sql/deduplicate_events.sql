SELECT event_id, min(ingestion_time) AS ingestion_time, count(*) AS copies,
       count(DISTINCT (event_id, event_type, event_time, ingestion_time, producer_version, schema_version, source_system, partition_key, trace_id)) > 1 AS envelope_conflict
FROM telemetry_events GROUP BY event_id
