WITH app_events AS {{closed_shards}}
SELECT event_date, user_pseudo_id, event_timestamp, platform, event_name, app_id, app_version
FROM {{flat_board_events}}
WHERE is_production
