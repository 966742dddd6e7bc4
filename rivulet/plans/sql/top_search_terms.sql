WITH e AS (SELECT * FROM activity_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
s AS (SELECT user_id, CASE WHEN json_valid(event_properties) AND json_type(event_properties) = 'OBJECT' THEN event_properties::JSON END AS j
      FROM e WHERE action_type = 'search'),
t AS (SELECT user_id, lower(regexp_replace(regexp_replace(j->>'$.search_term', '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS term
      FROM s WHERE json_type(j, '$.search_term') = 'VARCHAR'),
c AS (SELECT term, count(*) AS searches, count(DISTINCT user_id) AS users FROM t WHERE term <> '' GROUP BY term)
SELECT (row_number() OVER (ORDER BY searches DESC, term ASC))::INTEGER AS rank, term, searches, users FROM c ORDER BY rank LIMIT 20
