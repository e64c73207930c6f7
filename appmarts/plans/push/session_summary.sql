SELECT
    session_id, user_pseudo_id, local_date,
    min(event_timestamp) AS start_timestamp,
    max(event_timestamp) AS end_timestamp,
    count(*) AS events,
    first(event_name ORDER BY event_timestamp, event_name) AS entry_event,
    count(*) FILTER (is_push) AS pushes,
    count(*) FILTER (action = 'view_ad') AS ad_views,
    count(*) FILTER (is_contact) AS contacts,
    count(*) FILTER (action = 'new_ad') AS new_ads
FROM {{session_events}}
GROUP BY ALL
