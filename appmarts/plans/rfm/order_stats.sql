SELECT user_id, max(date) AS last_order_day, count(*) AS cnt_orders, sum(total) AS total
FROM {{sold_orders}}
WHERE user_id IS NOT NULL AND date <= '2021-12-18'
GROUP BY user_id
