WITH reported AS (
    SELECT DISTINCT user_pseudo_id, event_timestamp, order_id AS named_id
    FROM {{flat_shop_events}}
    WHERE event_name = 'purchase' AND order_id IS NOT NULL
)
SELECT
    coalesce(_id, named_id) AS order_id,
    CASE
        WHEN _id IS NULL THEN 'unknown_order'
        ELSE ['untracked', 'matched', 'doubled'][least(count(named_id), 2) + 1]
    END AS status,
    count(named_id) AS reports,
    min(event_timestamp) AS first_event_timestamp,
    state, total
FROM shop_orders
FULL JOIN reported ON named_id = _id
GROUP BY _id, named_id, state, total
