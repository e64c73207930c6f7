SELECT
    order_id, line_no, sold.user_id, product_id, date,
    lag(date) OVER (
        PARTITION BY sold.user_id, product_id
        ORDER BY sold.created_at NULLS FIRST, order_id, line_no
    ) AS preceding_date_purchase
FROM {{order_lines_exploded}}
JOIN {{sold_orders}} AS sold USING (order_id)
