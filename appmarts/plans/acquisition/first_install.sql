WITH installs AS {{installs_distinct}}
SELECT *
FROM installs AS own
ANTI JOIN installs AS earlier
    ON earlier.customer_id = own.customer_id AND earlier.install_time < own.install_time
