WITH e AS (SELECT * FROM payment_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
p AS (SELECT payment_id, arg_max(struct_pack(m := payment_method), (event_time, ingestion_time, event_id)).m AS payment_method,
             min((event_time, ingestion_time, event_id)) FILTER (WHERE payment_status = 'failed') AS first_failure,
             max((event_time, ingestion_time, event_id)) FILTER (WHERE payment_status IN ('authorised', 'captured', 'settled')) AS last_success,
             max(coalesce(payment_attempt, 1)) AS max_attempt
      FROM e GROUP BY payment_id)
SELECT payment_method, count(*) AS failed_payments, count(*) FILTER (WHERE last_success > first_failure) AS recovered,
       count(*) FILTER (WHERE last_success > first_failure) / count(*) AS recovery_rate, avg(max_attempt) AS mean_attempts
FROM p WHERE first_failure IS NOT NULL GROUP BY payment_method
