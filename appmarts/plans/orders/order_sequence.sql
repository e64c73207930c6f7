SELECT
    order_id, user_id, order_num, created_at,
    row_number() OVER history AS number_order,
    lag(order_id) OVER history AS previous_order_id,
    (date - lag(date) OVER history)::INT AS days_since_previous
FROM {{sold_orders}}
WINDOW history AS (PARTITION BY user_id ORDER BY created_at NULLS FIRST, order_id)
