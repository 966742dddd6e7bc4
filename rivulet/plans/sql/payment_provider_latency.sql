WITH e AS (SELECT * FROM payment_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
p AS (SELECT payment_provider, CASE WHEN json_valid(event_properties) AND json_type(event_properties) = 'OBJECT' THEN event_properties::JSON END AS j FROM e),
r AS (SELECT payment_provider,
        CASE WHEN json_type(j, '$.latency_ms') IN ('BIGINT', 'UBIGINT') THEN (j->>'$.latency_ms')::BIGINT
             WHEN json_type(j, '$.latency_ms') = 'DOUBLE' AND (j->>'$.latency_ms')::DOUBLE = floor((j->>'$.latency_ms')::DOUBLE) THEN (j->>'$.latency_ms')::DOUBLE::BIGINT END AS ms
      FROM p)
SELECT payment_provider, count(*) AS events, quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.95) AS p95_ms, max(ms) AS max_ms
FROM r WHERE ms IS NOT NULL GROUP BY payment_provider
