WITH e AS (SELECT * FROM activity_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
x AS (SELECT DISTINCT user_id, session_id, u.x.experiment_id AS experiment_id, u.x.variant AS variant
      FROM e, LATERAL (SELECT unnest(e.experiment_assignments) AS x) u),
p AS (SELECT user_id, session_id, bool_or(action_type = 'purchase_complete') AS purchased FROM e GROUP BY ALL)
SELECT experiment_id, variant, count(DISTINCT x.user_id) AS users, count(*) AS sessions, count(*) FILTER (WHERE purchased) AS purchasing_sessions,
       count(*) FILTER (WHERE purchased) / count(*) AS conversion
FROM x JOIN p USING (user_id, session_id) GROUP BY ALL
