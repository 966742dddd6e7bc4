with stored as (
    select group_id, topic, "partition", arg_max(committed_offset, (commit_time, commit_id)) as committed
    from consumer_commits group by all
)
select g.group_id, l.topic, l."partition", l."offset", l.log_time, l.key, l.value
from (select distinct group_id from consumer_commits) g cross join event_log l
left join stored s on s.group_id = g.group_id and s.topic = l.topic and s."partition" = l."partition"
where s.committed is null or l."offset" > s.committed
