SELECT
    local_date,
    pushes > 0 AS has_push,
    count(*) AS sessions,
    count(DISTINCT user_pseudo_id) AS devices,
    avg(events) AS mean_events,
    avg((end_timestamp - start_timestamp) / 1e6) AS mean_seconds,
    count(*) FILTER (contacts > 0) / count(*) AS contact_rate,
    count(*) FILTER (new_ads > 0) / count(*) AS new_ad_rate
FROM {{session_summary}}
GROUP BY ALL
