WITH placed AS (
    SELECT
        *,
        [platform, push_service, local_date::TEXT, utm_source, utm_medium, utm_campaign] AS combo,
        list_position(['phone', 'message', 'new_ad', 'view_ad', 'contact'], action) AS link
    FROM {{push_hit_metrics}}
), runs AS (
    SELECT *, link - if(list_count(combo) = 6, row_number() OVER chain, 0) AS run
    FROM placed
    WINDOW chain AS (PARTITION BY combo ORDER BY link)
)
SELECT
    platform, push_service, local_date, utm_source, utm_medium, utm_campaign,
    max(users) FILTER (action = 'phone') AS phone_users,
    max(hits) FILTER (action = 'phone') AS phone_hits,
    max(users) FILTER (action = 'message') AS message_users,
    max(hits) FILTER (action = 'message') AS message_hits,
    max(users) FILTER (action = 'contact') AS contact_users,
    max(hits) FILTER (action = 'contact') AS contact_hits,
    max(hits) FILTER (action = 'new_ad') AS new_ad_hits,
    max(users) FILTER (action = 'new_ad') AS new_ad_users,
    max(users) FILTER (action = 'view_ad') AS view_ad_users,
    max(hits) FILTER (action = 'view_ad') AS view_ad_hits
FROM runs
GROUP BY platform, push_service, local_date, utm_source, utm_medium, utm_campaign, run
