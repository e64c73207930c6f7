WITH sold AS (
    SELECT * FROM {{sold_orders}} WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), opening AS (
    SELECT DISTINCT ON (user_id) *, created_at + INTERVAL 504 HOUR AS watched_until
    FROM sold
    ORDER BY created_at, order_id
)
SELECT
    time_bucket(INTERVAL 7 DAY, opening.date, DATE '2021-01-01') AS week,
    contains(opening.line_items, '5eed00000000000000c0ffee') IS TRUE AS with_pack,
    count(DISTINCT opening.user_id) AS customers,
    count(DISTINCT sold.user_id) AS repeaters,
    repeaters / customers AS repeat_rate,
    coalesce(sum(sold.total), 0) AS follow_up_revenue
FROM opening
LEFT JOIN sold
    ON sold.user_id = opening.user_id
    AND sold.order_id <> opening.order_id
    AND sold.created_at <= watched_until
WHERE watched_until <= (SELECT max(created_at) FROM shop_orders)
GROUP BY 1, 2
