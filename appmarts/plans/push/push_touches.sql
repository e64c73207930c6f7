SELECT
    session_id, user_pseudo_id, event_timestamp, platform, local_date,
    push_service, utm_source, utm_medium, utm_campaign
FROM {{session_events}}
WHERE is_push
