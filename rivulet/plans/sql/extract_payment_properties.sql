WITH p AS (SELECT event_id, CASE WHEN json_valid(event_properties) AND json_type(event_properties) = 'OBJECT' THEN event_properties::JSON END AS j FROM payment_events)
SELECT event_id,
  CASE WHEN json_type(j, '$.anti_fraud_passed') = 'BOOLEAN' THEN (j->>'$.anti_fraud_passed')::BOOLEAN END AS anti_fraud_passed,
  CASE WHEN json_type(j, '$.latency_ms') IN ('BIGINT', 'UBIGINT') THEN (j->>'$.latency_ms')::BIGINT
       WHEN json_type(j, '$.latency_ms') = 'DOUBLE' AND (j->>'$.latency_ms')::DOUBLE = floor((j->>'$.latency_ms')::DOUBLE) THEN (j->>'$.latency_ms')::DOUBLE::BIGINT END AS latency_ms,
  CASE WHEN json_type(j, '$.risk_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j->>'$.risk_score')::DOUBLE END AS risk_score,
  CASE WHEN json_type(j, '$.pix_qr_dynamic') = 'BOOLEAN' THEN (j->>'$.pix_qr_dynamic')::BOOLEAN END AS pix_qr_dynamic,
  CASE WHEN json_type(j, '$.tokenized_card') = 'BOOLEAN' THEN (j->>'$.tokenized_card')::BOOLEAN END AS tokenized_card,
  CASE WHEN j IS NOT NULL THEN len(list_filter(json_keys(j), lambda k: k NOT IN ('anti_fraud_passed', 'latency_ms', 'risk_score', 'pix_qr_dynamic', 'tokenized_card')))::INTEGER END AS extra_keys
FROM p
