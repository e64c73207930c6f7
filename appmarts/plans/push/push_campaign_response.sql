SELECT
    utm_campaign, push_service,
    count(*) AS opens,
    count(DISTINCT user_pseudo_id) AS devices,
    count(delay) AS converted,
    count(delay) / count(*) AS rate,
    median(delay) AS median_delay
FROM {{push_delays}}
GROUP BY ALL
