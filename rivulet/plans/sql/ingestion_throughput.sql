SELECT topic, to_timestamp(floor(epoch(log_time) / 60) * 60) AS window_start, to_timestamp(floor(epoch(log_time) / 60) * 60 + 60) AS window_end,
       count(*) AS messages, sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS bytes, count(*) / 60.0 AS messages_per_second
FROM event_log GROUP BY ALL
