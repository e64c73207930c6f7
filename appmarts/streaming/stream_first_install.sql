SELECT DISTINCT ON (customer_id)
    customer_id,
    install_time AS first_install_time,
    max(install_time) OVER (PARTITION BY customer_id) AS last_install_time,
    media_source, channel, campaign
FROM {{installs_distinct}}
ORDER BY install_time, media_source NULLS LAST, channel NULLS LAST, campaign NULLS LAST
