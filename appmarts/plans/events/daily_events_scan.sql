WITH app_events AS {{closed_shards}}
SELECT
    event_date,
    (event_date - local_date)::INT AS lag_days,
    count(*) AS events,
    count(DISTINCT user_pseudo_id) AS devices,
    count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share
FROM {{flat_board_events}}
GROUP BY 1, 2
