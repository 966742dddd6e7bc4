WITH c AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_time, commit_id) AS previous_offset
           FROM consumer_commits)
SELECT commit_id, group_id, topic, "partition", commit_time, previous_offset, committed_offset,
       (SELECT count(*) FROM event_log e WHERE e.topic = c.topic AND e."partition" = c."partition"
          AND e."offset" > c.committed_offset AND e."offset" <= c.previous_offset) AS replayed_messages
FROM c WHERE committed_offset < previous_offset
