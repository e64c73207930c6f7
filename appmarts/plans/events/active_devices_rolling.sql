WITH active AS (
    SELECT DISTINCT
        user_pseudo_id AS device,
        local_date AS seen,
        min(local_date) OVER (PARTITION BY user_pseudo_id) AS first_seen
    FROM {{flat_board_events}}
    WHERE user_pseudo_id IS NOT NULL
)
SELECT
    local_date,
    count(DISTINCT device) FILTER (seen = local_date) AS daily,
    count(DISTINCT device) FILTER (seen >= local_date - 6) AS weekly,
    count(DISTINCT device) AS monthly,
    count(DISTINCT device) FILTER (first_seen = local_date) AS new_devices,
    daily / monthly AS stickiness
FROM (SELECT DISTINCT seen AS local_date FROM active)
JOIN active ON seen BETWEEN local_date - 29 AND local_date
GROUP BY local_date
