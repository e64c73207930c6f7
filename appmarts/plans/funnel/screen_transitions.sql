WITH views AS (
    SELECT DISTINCT user_pseudo_id, event_timestamp, firebase_screen AS from_screen
    FROM {{flat_shop_events}}
    WHERE event_name = 'screen_view' AND user_pseudo_id IS NOT NULL AND firebase_screen IS NOT NULL
), moved AS (
    SELECT
        *,
        CASE WHEN lead(event_timestamp) OVER path - event_timestamp < 31 * 60 * 1000000 THEN
            lead(from_screen) OVER path
        END AS to_screen
    FROM views
    WINDOW path AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp, from_screen)
)
SELECT
    from_screen, to_screen,
    count(*) AS moves,
    count(DISTINCT user_pseudo_id) AS devices,
    count(*) / sum(count(*)) OVER (PARTITION BY from_screen) AS share
FROM moved
GROUP BY from_screen, to_screen
