WITH flat AS {{flat_shop_events}}
SELECT DISTINCT user_pseudo_id, event_timestamp AS add_timestamp, local_date
FROM flat AS added
WHERE event_name IN ('add_to_cart', 'add_to_card')
    AND user_pseudo_id IS NOT NULL
    AND event_timestamp + 3600000000 <= (SELECT max(event_timestamp) FROM flat)
    AND NOT EXISTS (
        SELECT 1
        FROM flat AS later
        WHERE later.user_pseudo_id = added.user_pseudo_id
            AND later.event_name IN ('add_to_cart', 'add_to_card', 'purchase')
            AND later.event_timestamp - added.event_timestamp
                BETWEEN if(later.event_name = 'purchase', 0, 1) AND 3600000000
    )
