WITH app_events AS {{closed_shards}}
SELECT user_pseudo_id, event_timestamp, event_name, platform, local_date, session_no, session_id
FROM {{sessions_of_all_shards}}
