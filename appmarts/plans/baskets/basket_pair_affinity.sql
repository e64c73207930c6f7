WITH held AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS singles FROM {{basket_items}})
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS baskets,
    baskets / a.singles AS confidence_a_to_b,
    baskets / b.singles AS confidence_b_to_a,
    baskets * (SELECT count(DISTINCT order_id) FROM held) / (a.singles * b.singles) AS lift
FROM held AS a
JOIN held AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.singles, b.singles
HAVING baskets >= 3
