WITH with_ads AS (
    -- The flat events have no ad_id, so it takes the place of a parameter that ads do not need.
    WITH app_events AS (
        SELECT * REPLACE ([
            {'key': if(entry.key = 'ad_id', 'utm_medium', entry.key), 'value': entry.value}
            FOR entry IN event_params IF entry.key != 'utm_medium'
        ] AS event_params)
        FROM app_events
    )
    SELECT
        *,
        utm_medium AS ad_id,
        min(event_timestamp) FILTER (is_push) OVER (PARTITION BY session_id)
            < event_timestamp AS pushed
    FROM {{session_events}}
), days AS (
    SELECT
        ad_id, local_date,
        count(*) FILTER (NOT is_contact) AS views,
        count(DISTINCT user_pseudo_id) FILTER (NOT is_contact) AS viewers,
        count(*) FILTER (is_contact) AS contacts,
        count(*) FILTER (pushed AND NOT is_contact) AS push_views,
        count(*) FILTER (pushed AND is_contact) AS push_contacts
    FROM with_ads
    WHERE is_contact OR event_name = 'view_ad'
    GROUP BY ALL
)
SELECT *, (
    SELECT count(DISTINCT user_pseudo_id) FROM with_ads AS earlier
    WHERE is_contact
        AND earlier.ad_id IS NOT DISTINCT FROM days.ad_id
        AND earlier.local_date <= days.local_date
) AS leads_to_date
FROM days
