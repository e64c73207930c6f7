-- Delivered orders with their local time, day and Sunday-starting week.
SELECT
    _id AS order_id,
    * EXCLUDE (_id, state),
    timezone('Asia/Dubai', timezone('UTC', created_at)) AS local_time,
    local_time::DATE AS date,
    time_bucket(INTERVAL 7 DAY, local_time::DATE, DATE '2021-01-03') AS week
FROM shop_orders
WHERE state = 'delivered'
