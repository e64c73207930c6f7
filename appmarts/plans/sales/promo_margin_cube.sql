SELECT
    grouping(promo, sale_flg, source)::INT AS rolled_up,
    promo, sale_flg, source,
    count(*) AS lines,
    count(DISTINCT order_id) AS orders,
    sum(amount) AS revenue,
    sum(cost_price * quantity) AS cost,
    round(revenue - cost, 4) AS margin
FROM (SELECT *, (sale IS NOT NULL)::INT AS sale_flg FROM {{sold_lines}})
WHERE price_per_unit + cost_price + quantity IS NOT NULL
GROUP BY CUBE (promo, sale_flg, source)
HAVING count(*) > 0
