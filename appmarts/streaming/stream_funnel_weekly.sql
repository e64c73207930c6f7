WITH reached AS (
    SELECT
        week, user_pseudo_id,
        unnest([
            if(event_name = 'welcome_offer_show', 'offer_show', NULL),
            if(event_name = 'welcome_offer_claim_click', 'offer_claim', NULL),
            if(event_name = 'screen_view' AND firebase_screen = '/categories', 'showcase', NULL),
            if(event_name IN ('add_to_cart', 'add_to_card'), 'add_to_cart', NULL),
            if(event_name = 'purchase' AND _id IS NOT NULL, 'purchase', NULL),
            if(event_name = 'purchase' AND state = 'delivered', 'delivered', NULL)
        ]) AS step
    FROM {{flat_shop_events}}
    LEFT JOIN shop_orders ON _id = order_id
    WHERE week = first_touch_week AND user_pseudo_id IS NOT NULL
)
SELECT week, step, count(DISTINCT user_pseudo_id) AS devices
FROM reached
WHERE step IS NOT NULL
GROUP BY ALL
