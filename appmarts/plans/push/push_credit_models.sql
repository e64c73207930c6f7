WITH pairs AS (
    SELECT
        done.id, done.action, opened.utm_campaign,
        (opened.event_timestamp = min(opened.event_timestamp) OVER own)::INT AS is_first,
        (opened.event_timestamp = max(opened.event_timestamp) OVER own)::INT AS is_last
    FROM (SELECT *, row_number() OVER () AS id FROM {{action_events}}) AS done
    JOIN {{push_touches}} AS opened USING (session_id)
    WHERE opened.event_timestamp < done.event_timestamp
    WINDOW own AS (PARTITION BY done.id)
), shares AS (
    SELECT
        action, utm_campaign,
        is_first / sum(is_first) OVER own AS first_touch,
        is_last / sum(is_last) OVER own AS last_touch,
        1 / count(*) OVER own AS linear
    FROM pairs
    WINDOW own AS (PARTITION BY id)
)
SELECT utm_campaign, action, count(*) AS every_touch, sum(COLUMNS('_touch|linear'))
FROM shares
GROUP BY ALL
