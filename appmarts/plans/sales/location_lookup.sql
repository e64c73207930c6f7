SELECT order_id, location_id, location_code
FROM {{sold_orders}}
LEFT JOIN locations ON locations._id = location_id
