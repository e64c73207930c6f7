-- The buyers whose spend is forecast, and what they spent.
SELECT
    user_id,
    coalesce(past.total, 0) AS past_spend,
    coalesce(sum(sold.total) FILTER (date BETWEEN '2021-12-19' AND '2022-01-08'), 0) AS actual_spend
FROM {{order_stats}} AS past
JOIN {{sold_orders}} AS sold USING (user_id)
GROUP BY user_id, past.total
