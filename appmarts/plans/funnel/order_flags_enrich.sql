SELECT user_pseudo_id, event_timestamp, order_id, with_pack, delivered
FROM {{event_whitelist}}
LEFT JOIN {{order_flags}} USING (order_id)
WHERE event_name = 'purchase'
