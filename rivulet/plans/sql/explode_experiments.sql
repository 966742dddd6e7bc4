WITH l AS (
  SELECT event_id, user_id, session_id, unnest(range(len(experiment_assignments))) AS position,
         unnest(experiment_assignments) AS x FROM activity_events)
SELECT event_id, user_id, session_id, position::INTEGER AS position, x.experiment_id, x.variant FROM l
