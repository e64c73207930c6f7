SELECT
    week, first_touch_week, user_pseudo_id, event_timestamp, event_name, firebase_screen, order_id
FROM {{flat_shop_events}}
WHERE event_date > '2021-11-26' AND event_name IN (
    'first_open', 'welcome_offer_show', 'welcome_offer_claim_click', 'screen_view',
    'add_to_cart', 'add_to_card', 'purchase'
)
