SELECT
    _id AS order_id,
    created_at,
    count(event_timestamp) > 0 AS tracked,
    min(event_timestamp) AS first_event_timestamp
FROM order_changes
LEFT JOIN (SELECT * FROM {{flat_shop_events}} WHERE event_name = 'purchase') AS reported
    ON reported.order_id = _id AND abs(event_timestamp - epoch_us(created_at)) <= 1800000000
WHERE state = 'created' AND created_at IS NOT NULL
GROUP BY _id, created_at
