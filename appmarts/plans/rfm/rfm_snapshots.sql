SELECT
    execution_date, user_id, created_at, email, first_name, last_name, phone,
    days_diff_last_day, last_order_day, cnt_orders, round(total)::BIGINT AS total,
    r, f, m, sum, type
FROM {{daily_scores}}
