-- Every shop event with its local date, funnel weeks and the parameters that matter.
SELECT
    event_date, user_pseudo_id, event_timestamp, user_first_touch_timestamp, event_name,
    [p FOR p IN event_params IF p.key = 'firebase_screen'][1].value.string_value AS firebase_screen,
    [p FOR p IN event_params IF p.key = 'order_id'][1].value.string_value AS order_id,
    timezone('Asia/Dubai', timezone('UTC', make_timestamp(event_timestamp)))::DATE AS local_date,
    timezone('Asia/Dubai', timezone('UTC', make_timestamp(user_first_touch_timestamp)))::DATE
        AS first_touch_date,
    time_bucket(INTERVAL 7 DAY, local_date, DATE '2021-01-01') AS week,
    time_bucket(INTERVAL 7 DAY, first_touch_date, DATE '2021-01-01') AS first_touch_week
FROM shop_events
