-- Every push open with the seconds to the next seller contact of its session.
WITH kept AS {{session_events}}
SELECT
    *,
    (
        SELECT (min(later.event_timestamp) - opened.event_timestamp) / 1e6
        FROM kept AS later
        WHERE later.session_id = opened.session_id
            AND later.is_contact
            AND later.event_timestamp > opened.event_timestamp
    ) AS delay
FROM kept AS opened
WHERE is_push
