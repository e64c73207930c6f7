WITH all_lines AS (
    WITH shop_orders AS (SELECT * REPLACE ('delivered' AS state) FROM shop_orders)
    SELECT * FROM {{sold_lines}}
), listed AS (
    SELECT unnest(TRY_CAST(subcategories AS JSON) ->> '$[*]') AS category_id FROM products
), links (link, pointers, targets) AS (
    SELECT 'order_user', list(user_id), (SELECT list(_id) FROM shop_users) FROM shop_orders
    UNION ALL
    SELECT 'order_location', list(location_id), (SELECT list(_id) FROM locations) FROM shop_orders
    UNION ALL
    SELECT 'line_product', list(product_id), (SELECT list(_id) FROM products) FROM all_lines
    UNION ALL
    SELECT 'product_category', list(category_id), (SELECT list(_id) FROM categories) FROM listed
    UNION ALL
    SELECT 'category_parent', list(parent_id), list(_id) FROM categories
    UNION ALL
    SELECT 'purchase_order', list(order_id), (SELECT list(_id) FROM shop_orders)
    FROM {{flat_shop_events}}
    WHERE event_name = 'purchase'
    UNION ALL
    SELECT 'install_user', list(customer_id), (SELECT list(_id) FROM shop_users)
    FROM {{installs_union}}
), dangling AS (
    SELECT *
    FROM (SELECT link, unnest(pointers) AS value FROM links)
    ANTI JOIN (SELECT link, unnest(targets) AS value FROM links) USING (link, value)
)
SELECT
    link,
    coalesce(len(pointers), 0) AS checked,
    checked - coalesce(list_count(pointers), 0) AS missing,
    (SELECT count(value) FROM dangling WHERE dangling.link = links.link) AS orphans,
    (SELECT count(DISTINCT value) FROM dangling WHERE dangling.link = links.link) AS orphan_values
FROM links
