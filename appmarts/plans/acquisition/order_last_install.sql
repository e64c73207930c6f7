SELECT DISTINCT ON (order_id)
    order_id, user_id, created_at, total, install_time, media_source, channel, campaign
FROM {{sold_orders}}
LEFT JOIN {{installs_distinct}} ON customer_id = user_id AND install_time <= created_at
ORDER BY install_time DESC, media_source NULLS LAST, channel NULLS LAST, campaign NULLS LAST
