WITH RECURSIVE held AS MATERIALIZED (
    SELECT *, count(DISTINCT order_id) OVER () AS all_baskets FROM {{basket_items}}
), grown AS (
    SELECT order_id, all_baskets, [product_id] AS chosen FROM held
    UNION ALL
    SELECT order_id, held.all_baskets, list_append(chosen, product_id)
    FROM grown
    JOIN held USING (order_id)
    WHERE product_id > chosen[-1] AND len(chosen) < 4
    QUALIFY 1000 * count(*) OVER (PARTITION BY chosen, product_id)
        >= greatest(5000, held.all_baskets)
)
SELECT
    array_to_string(chosen, ',') AS items,
    len(chosen)::INT AS size,
    count(*) AS baskets,
    count(*) / all_baskets AS support
FROM grown
WHERE len(chosen) >= 2
GROUP BY chosen, all_baskets
