SELECT topic, arg_min("partition", (log_time, "partition", "offset")) AS first_partition,
       arg_min("offset", (log_time, "partition", "offset")) AS first_offset, min(log_time) AS first_log_time,
       count(*) AS copies, any_value(octet_length(value))::INTEGER AS value_bytes
FROM event_log GROUP BY topic, key, value HAVING count(*) > 1
