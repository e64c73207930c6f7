SELECT
    week, user_pseudo_id, event_timestamp, event_name,
    event_name = 'welcome_offer_show' AS welcome_offer_show,
    event_name = 'welcome_offer_claim_click' AS welcome_offer_claim_click,
    with_pack IS TRUE AS first_purchase_wp,
    (with_pack AND delivered) IS TRUE AS first_purchase_wp_delivered,
    (event_name = 'screen_view' AND firebase_screen = '/categories') IS TRUE AS showcase,
    event_name IN ('add_to_cart', 'add_to_card') AS add_to_cart,
    known.order_id IS NOT NULL AS purchase_all,
    delivered IS TRUE AS purchase_all_delivered
FROM {{event_whitelist}} AS event
LEFT JOIN {{order_flags}} AS known ON known.order_id = event.order_id AND event_name = 'purchase'
WHERE week = first_touch_week
