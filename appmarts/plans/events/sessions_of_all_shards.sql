-- Production events with their sessions, by sorting each device's events.
WITH paused AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER in_time AS pause
    FROM {{flat_board_events}}
    WHERE is_production
    WINDOW in_time AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp)
)
SELECT
    *,
    CASE WHEN user_pseudo_id IS NOT NULL THEN
        1 + count(*) FILTER (pause >= 31 * 60 * 1000000) OVER in_time
    END AS session_no,
    local_date || '-' || user_pseudo_id || '-' || session_no AS session_id
FROM paused
WINDOW in_time AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp)
