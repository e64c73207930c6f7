WITH paused AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER in_time AS pause
    FROM app_events
    WHERE user_pseudo_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (pause >= 31 * 60 * 1000000) OVER in_time AS session_no
    FROM paused
    WINDOW in_time AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp)
)
SELECT
    user_pseudo_id,
    min(event_timestamp) AS start_timestamp,
    max(event_timestamp) AS end_timestamp,
    count(*) AS events,
    count(*) FILTER (event_name = 'view_ad') AS ad_views
FROM numbered
GROUP BY user_pseudo_id, session_no
