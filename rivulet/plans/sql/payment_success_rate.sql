WITH e AS (SELECT * FROM payment_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
a AS (
  SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start,
         to_timestamp(floor(epoch(event_time) / 3600) * 3600 + 3600) AS window_end,
         payment_method, count(*) AS event_count,
         count(*) FILTER (WHERE payment_status IN ('authorised', 'captured', 'settled')) AS succeeded,
         count(*) FILTER (WHERE payment_status IN ('failed', 'cancelled')) AS failed,
         count(*) FILTER (WHERE payment_status IN ('initiated', 'pending')) AS open,
         count(*) FILTER (WHERE payment_status IN ('refunded', 'chargeback')) AS reversed
  FROM e GROUP BY ALL)
SELECT *, CASE WHEN succeeded + failed > 0 THEN succeeded / (succeeded + failed) END AS success_rate FROM a
