-- The buyers that the churn model scores, and whether they churned.
SELECT
    user_id,
    (DATE '2021-12-18' - last_order_day)::INT AS days_idle,
    count(*) FILTER (date BETWEEN '2021-12-19' AND '2022-01-08') = 0 AS churned
FROM {{order_stats}}
JOIN {{sold_orders}} USING (user_id)
GROUP BY user_id, last_order_day
