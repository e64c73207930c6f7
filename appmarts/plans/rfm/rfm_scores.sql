SELECT user_id, days_diff_last_day, cnt_orders, total, r, f, m
FROM {{daily_scores}}
WHERE execution_date = '2021-12-18'
