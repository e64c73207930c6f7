WITH RECURSIVE marks AS (
    SELECT _id AS user_id, 'phone ' || phone[-9:] AS mark
    FROM shop_users
    WHERE phone[-9:] SIMILAR TO '[0-9]{9}' AND phone[-9:] <> '000000000'
    UNION
    SELECT shop_users._id, 'device ' || user_pseudo_id
    FROM {{flat_shop_events}}
    JOIN shop_orders ON shop_orders._id = order_id
    JOIN shop_users ON shop_users._id = user_id
    WHERE event_name = 'purchase'
), linked (user_id, other) AS (
    SELECT _id, _id FROM shop_users
    UNION
    SELECT linked.user_id, far.user_id
    FROM linked
    JOIN marks AS near ON near.user_id = other
    JOIN marks AS far USING (mark)
), members AS (
    SELECT user_id, min(other) AS cluster_id, count(*) AS cluster_size FROM linked GROUP BY user_id
), packs AS (
    SELECT cluster_id, count(*) AS received
    FROM members
    JOIN {{sold_orders}} USING (user_id)
    WHERE contains(line_items, '5eed00000000000000c0ffee')
    GROUP BY cluster_id
)
SELECT members.*, coalesce(received, 0) AS welcome_packs
FROM members
LEFT JOIN packs USING (cluster_id)
