SELECT
    week, location_code,
    row_number() OVER (PARTITION BY week, location_code ORDER BY sum(amount) DESC, sku)::INT
        AS place,
    sku,
    sum(amount) AS revenue,
    count(DISTINCT order_id) AS orders
FROM {{sold_lines}}
JOIN {{location_lookup}} USING (order_id)
WHERE sku IS NOT NULL AND week IS NOT NULL
GROUP BY week, location_code, sku
QUALIFY place <= 10
