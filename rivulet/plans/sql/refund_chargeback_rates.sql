WITH e AS (SELECT * FROM payment_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
p AS (SELECT merchant_id, payment_id, bool_or(payment_status = 'refunded') AS r, bool_or(payment_status = 'chargeback') AS c FROM e GROUP BY ALL)
SELECT merchant_id, count(*) AS payments, count(*) FILTER (WHERE r) AS refunded, count(*) FILTER (WHERE c) AS chargebacks,
       count(*) FILTER (WHERE r) / count(*) AS refund_rate, count(*) FILTER (WHERE c) / count(*) AS chargeback_rate
FROM p GROUP BY merchant_id
