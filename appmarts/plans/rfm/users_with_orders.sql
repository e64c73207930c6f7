SELECT user_id, created_at, email, first_name, last_name, phone, last_order_day, cnt_orders, total
FROM {{daily_scores}}
WHERE execution_date = '2021-12-18'
