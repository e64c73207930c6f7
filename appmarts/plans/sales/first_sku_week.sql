SELECT sold.user_id, sku, min(sold.week) AS first_sku_week
FROM {{sold_orders}} AS sold
LEFT JOIN {{sold_lines}} USING (order_id)
GROUP BY ALL
