SELECT event_id, user_id, list_sort(list_filter([
  CASE WHEN NOT coalesce((platform = 'web' AND channel IN ('web', 'email', 'paid_media', 'organic'))
         OR (platform IN ('android', 'ios') AND channel IN ('mobile_app', 'push_notification', 'paid_media', 'organic')), false) THEN 'platform_channel' END,
  CASE WHEN NOT coalesce((platform = 'web' AND device_type IN ('desktop', 'mobile', 'tablet'))
         OR (platform IN ('android', 'ios') AND device_type IN ('mobile', 'tablet')), false) THEN 'platform_device' END,
  CASE WHEN (referrer IS NULL) <> coalesce(page IN ('/', '/home'), false) THEN 'referrer_presence' END,
  CASE WHEN (campaign_id IS NOT NULL) <> coalesce(channel IN ('paid_media', 'email', 'push_notification'), false) THEN 'campaign_presence' END,
  CASE WHEN len(experiment_assignments) <> len(list_distinct(list_transform(experiment_assignments, lambda x: coalesce(x.experiment_id, '\u0000null')))) THEN 'repeated_experiment' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM activity_events
