WITH f AS (SELECT user_id, CAST(min(event_time) AS DATE) AS cohort_day FROM activity_events GROUP BY user_id),
d AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM activity_events),
s AS (SELECT cohort_day, count(*) AS cohort_size FROM f GROUP BY 1),
g AS (SELECT cohort_day, cohort_size, unnest(range(7)) AS day_offset FROM s),
r AS (SELECT f.cohort_day, (d.day - f.cohort_day) AS day_offset, count(*) AS retained FROM d JOIN f USING (user_id)
      WHERE d.day - f.cohort_day BETWEEN 0 AND 6 GROUP BY ALL)
SELECT g.cohort_day, g.day_offset::INTEGER AS day_offset, g.cohort_size, coalesce(r.retained, 0) AS retained,
       coalesce(r.retained, 0) / g.cohort_size AS retention
FROM g LEFT JOIN r ON g.cohort_day = r.cohort_day AND g.day_offset = r.day_offset
