WITH windowed AS (
    SELECT
        user_pseudo_id,
        time_bucket(INTERVAL 5 MINUTE, make_timestamp(event_timestamp))
            - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS window_start
    FROM app_events
    WHERE event_name = 'phone_show' AND user_pseudo_id IS NOT NULL
)
SELECT *, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS phone_shows
FROM windowed
GROUP BY ALL
HAVING phone_shows >= 20
