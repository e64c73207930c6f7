WITH credited AS (
    SELECT
        done.local_date, done.user_pseudo_id, opened.utm_campaign,
        CASE opened.session_id = done.session_id
            WHEN TRUE THEN 'same_session' WHEN FALSE THEN 'earlier_session' ELSE 'none'
        END AS reach
    FROM (SELECT *, row_number() OVER () AS id FROM {{action_events}} WHERE is_contact) AS done
    LEFT JOIN {{push_touches}} AS opened
        ON opened.user_pseudo_id = done.user_pseudo_id
        AND done.event_timestamp - opened.event_timestamp BETWEEN 1 AND 86400000000
    QUALIFY 1 = row_number() OVER (
        PARTITION BY done.id ORDER BY opened.event_timestamp DESC, opened.utm_campaign NULLS LAST
    )
)
SELECT
    local_date, reach, utm_campaign,
    count(*) AS contacts,
    count(DISTINCT user_pseudo_id) AS devices
FROM credited
GROUP BY ALL
