SELECT * EXCLUDE (event_time, event_name), count(*) AS report_rows
FROM {{installs_union}}
WHERE customer_id IS NOT NULL AND install_time IS NOT NULL
GROUP BY ALL
