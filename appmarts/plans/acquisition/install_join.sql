SELECT * EXCLUDE (customer_id, report, report_rows)
FROM {{promo_user_match}}
LEFT JOIN {{first_install}} ON customer_id = user_id
