SELECT user_pseudo_id, session_no, min(event_timestamp) AS start_timestamp
FROM {{session_events}}
GROUP BY ALL
