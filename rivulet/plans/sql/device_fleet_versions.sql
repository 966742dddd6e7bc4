WITH e AS (SELECT * FROM telemetry_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1),
d AS (SELECT device_id, arg_max(struct_pack(platform := platform, app_version := app_version), (event_time, ingestion_time, event_id)) AS l
      FROM e GROUP BY device_id),
c AS (SELECT l.platform AS platform, l.app_version AS app_version, count(*) AS devices FROM d GROUP BY ALL)
SELECT *, devices / sum(devices) OVER () AS share FROM c
