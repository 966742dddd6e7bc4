WITH e AS (SELECT * FROM activity_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1)
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(event_time) / 3600) * 3600 + 3600) AS window_end,
       lower(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS region,
       count(DISTINCT user_id) AS active_users, count(DISTINCT session_id) AS sessions, count(*) AS events,
       count(*) FILTER (WHERE is_authenticated) AS authenticated_events,
       count(*) FILTER (WHERE action_type = 'purchase_complete') AS purchases
FROM e GROUP BY ALL
