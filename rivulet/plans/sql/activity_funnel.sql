WITH e AS (SELECT user_id, session_id, action_type, (event_time, ingestion_time, event_id) AS k FROM activity_events
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
s1 AS (SELECT user_id, session_id, min(k) AS k FROM e WHERE action_type = 'page_view' GROUP BY ALL),
s2 AS (SELECT e.user_id, e.session_id, min(e.k) AS k FROM e JOIN s1 USING (user_id, session_id) WHERE e.action_type = 'add_to_cart' AND e.k > s1.k GROUP BY ALL),
s3 AS (SELECT e.user_id, e.session_id, min(e.k) AS k FROM e JOIN s2 USING (user_id, session_id) WHERE e.action_type = 'checkout_start' AND e.k > s2.k GROUP BY ALL),
s4 AS (SELECT e.user_id, e.session_id, min(e.k) AS k FROM e JOIN s3 USING (user_id, session_id) WHERE e.action_type = 'purchase_complete' AND e.k > s3.k GROUP BY ALL),
c AS (SELECT 1 AS step_index, 'page_view' AS action_type, (SELECT count(*) FROM s1) AS sessions
      UNION ALL SELECT 2, 'add_to_cart', (SELECT count(*) FROM s2)
      UNION ALL SELECT 3, 'checkout_start', (SELECT count(*) FROM s3)
      UNION ALL SELECT 4, 'purchase_complete', (SELECT count(*) FROM s4))
SELECT step_index::INTEGER AS step_index, action_type, sessions,
       CASE WHEN lag(sessions) OVER (ORDER BY step_index) > 0 THEN sessions / lag(sessions) OVER (ORDER BY step_index) END AS conversion_from_previous,
       CASE WHEN first_value(sessions) OVER (ORDER BY step_index) > 0 THEN sessions / first_value(sessions) OVER (ORDER BY step_index) END AS conversion_from_start
FROM c
