WITH f AS (SELECT user_id, CAST(min(event_time) AS DATE) AS first_day FROM activity_events GROUP BY user_id),
d AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM activity_events)
SELECT day, count(*) AS active_users, count(*) FILTER (WHERE day = first_day) AS new_users,
       count(*) - count(*) FILTER (WHERE day = first_day) AS returning_users
FROM d JOIN f USING (user_id) GROUP BY day
