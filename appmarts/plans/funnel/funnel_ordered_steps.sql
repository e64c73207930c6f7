WITH RECURSIVE marked AS (
    SELECT
        *,
        CASE
            WHEN event_name = 'first_open' THEN 1
            WHEN event_name = 'screen_view' AND firebase_screen = '/categories' THEN 2
            WHEN event_name IN ('add_to_cart', 'add_to_card') THEN 3
            WHEN event_name = 'purchase' THEN 4
        END AS kind
    FROM {{flat_shop_events}}
    WHERE user_pseudo_id IS NOT NULL
), taken (device, week, step, started, reached, took) AS (
    SELECT user_pseudo_id, min(week), 1, min(event_timestamp), min(event_timestamp), NULL::DOUBLE
    FROM marked
    WHERE kind = 1
    GROUP BY user_pseudo_id
    UNION ALL
    SELECT
        device, taken.week, step + 1, started,
        min(event_timestamp), (min(event_timestamp) - reached) / 1e6
    FROM taken
    LEFT JOIN marked
        ON user_pseudo_id = device
        AND kind = step + 1
        AND event_timestamp > reached
        AND event_timestamp <= started + 604800000000
    WHERE step < 4
    GROUP BY device, taken.week, step, started, reached
)
SELECT
    week, step,
    count(reached) AS devices,
    devices / nullif(lag(devices) OVER (PARTITION BY week ORDER BY step), 0) AS conversion,
    median(took) AS median_seconds
FROM taken
GROUP BY week, step
