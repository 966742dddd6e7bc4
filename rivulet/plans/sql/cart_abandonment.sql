WITH e AS (SELECT * FROM activity_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
s AS (SELECT user_id, session_id, CAST(min(event_time) AS DATE) AS day, bool_or(action_type = 'add_to_cart') AS cart,
             bool_or(action_type = 'purchase_complete') AS purchase FROM e GROUP BY ALL)
SELECT day, count(*) AS sessions, count(*) FILTER (WHERE cart) AS carts, count(*) FILTER (WHERE cart AND NOT purchase) AS abandoned,
       CASE WHEN count(*) FILTER (WHERE cart) > 0 THEN count(*) FILTER (WHERE cart AND NOT purchase) / count(*) FILTER (WHERE cart) END AS abandonment_rate
FROM s GROUP BY day
