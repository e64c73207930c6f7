WITH shop_orders AS {{orders_replica_merge}}, figures AS (
    SELECT user_id, max(date) AS last_order_day, count(*) AS cnt_orders, sum(total) AS total
    FROM {{sold_orders}}
    WHERE user_id IS NOT NULL AND date <= '2022-01-10'
    GROUP BY user_id
)
SELECT
    *,
    if(last_order_day >= '2022-01-03', '3', if(last_order_day >= '2021-12-20', '2', '1')) AS r,
    if(cnt_orders >= 5, '3', if(cnt_orders >= 2, '2', '1')) AS f,
    if(total IS NULL, NULL, if(total >= 125, '3', if(total >= 60, '2', '1'))) AS m
FROM figures
