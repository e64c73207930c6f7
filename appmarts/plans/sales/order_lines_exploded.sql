SELECT
    order_id, line_no, sold.order_num, sold.user_id, sold.created_at, location_code, sold.promo,
    product_id, price_per_unit, quantity, cost_price, sale, source
FROM {{sold_orders}} AS sold
JOIN {{location_lookup}} USING (order_id)
LEFT JOIN {{sold_lines}} USING (order_id)
