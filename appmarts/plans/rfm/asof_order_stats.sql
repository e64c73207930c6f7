WITH sold AS (SELECT * FROM {{sold_orders}} WHERE date IS NOT NULL)
SELECT
    user_id, valid_from,
    min(date) FILTER (date > valid_from) - 1 AS valid_to,
    count(*) FILTER (date <= valid_from) AS cnt_orders,
    sum(total) FILTER (date <= valid_from) AS total
FROM (SELECT DISTINCT user_id, date AS valid_from FROM sold)
JOIN sold USING (user_id)
GROUP BY ALL
