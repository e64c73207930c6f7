SELECT event_date, event_name, count(*) AS events, count(DISTINCT user_pseudo_id) AS devices
FROM (SELECT DISTINCT * FROM app_events)
GROUP BY ALL
