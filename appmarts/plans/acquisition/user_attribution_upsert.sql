WITH first_load AS (
    WITH
        shop_users AS (SELECT * FROM shop_users WHERE created_at < '2021-12-19'),
        promo_forms AS (SELECT * FROM promo_forms WHERE submitted_at < '2021-12-19'),
        installs_ios AS (SELECT * FROM installs_ios WHERE event_time < '2021-12-19'),
        installs_android AS (SELECT * FROM installs_android WHERE event_time < '2021-12-19')
    SELECT user_id, list_sort(list(loaded)) AS held
    FROM {{user_attribution}} AS loaded
    GROUP BY user_id
)
SELECT
    latest.*,
    CASE
        WHEN held IS NULL THEN 'new'
        WHEN held IS DISTINCT FROM list_sort(list(latest) OVER (PARTITION BY user_id))
            THEN 'restated'
        ELSE 'same'
    END AS status
FROM {{user_attribution}} AS latest
LEFT JOIN first_load USING (user_id)
