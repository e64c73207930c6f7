SELECT * EXCLUDE (line_items, local_time, week) FROM {{sold_orders}}
