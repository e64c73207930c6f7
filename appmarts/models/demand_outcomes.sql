-- The stores and products whose demand is forecast, and what they sold.
SELECT
    location_id, product_id,
    sum(if(week = '2021-12-19', quantity, 0)) AS last_week_units,
    sum(if(week = '2021-12-26', quantity, 0)) AS actual_units
FROM {{sold_lines}}
WHERE location_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
GROUP BY ALL
HAVING min(date) < '2021-12-26'
