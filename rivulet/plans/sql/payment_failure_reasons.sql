WITH e AS (SELECT * FROM payment_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time, event_time,
           payment_status NULLS FIRST, payment_method NULLS FIRST, failure_reason NULLS FIRST) = 1),
c AS (SELECT CAST(event_time AS DATE) AS day, payment_method, failure_reason, count(*) AS failures
      FROM e WHERE payment_status = 'failed' GROUP BY ALL)
SELECT *, failures / sum(failures) OVER (PARTITION BY day, payment_method) AS share FROM c
