WITH e AS (SELECT * FROM activity_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1)
SELECT user_id, session_id, min(event_time) AS session_start, max(event_time) AS session_end,
       floor(epoch(max(event_time)) - epoch(min(event_time)))::BIGINT AS duration_seconds, count(*) AS event_count,
       count(DISTINCT page) AS distinct_pages, arg_min(struct_pack(p := page), (event_time, ingestion_time, event_id)).p AS entry_page,
       arg_max(struct_pack(p := page), (event_time, ingestion_time, event_id)).p AS exit_page,
       coalesce(bool_or(action_type = 'purchase_complete'), false) AS purchased, coalesce(bool_or(is_authenticated), false) AS authenticated
FROM e GROUP BY user_id, session_id
