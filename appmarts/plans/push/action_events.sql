SELECT session_id, user_pseudo_id, event_timestamp, platform, local_date, action, is_contact
FROM {{session_events}}
WHERE action IS NOT NULL
