WITH pairs AS {{hits_after_push}}, counted AS (
    SELECT * FROM pairs
    UNION ALL
    SELECT * REPLACE ('contact' AS action) FROM pairs WHERE action IN ('phone', 'message')
)
SELECT
    platform, push_service, left(session_id, 10)::DATE AS local_date,
    utm_source, utm_medium, utm_campaign, action,
    count(DISTINCT user_pseudo_id) AS users,
    count(*) AS hits
FROM counted
GROUP BY ALL
