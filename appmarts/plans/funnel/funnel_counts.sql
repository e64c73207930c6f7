SELECT
    week,
    count(DISTINCT if(COLUMNS('^welcome|purchase|showcase|cart'), user_pseudo_id, NULL))
FROM {{funnel_event_labels}}
GROUP BY week
