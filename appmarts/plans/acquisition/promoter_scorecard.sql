WITH won AS {{first_promo_touch}}, sold AS {{sold_orders}}, signups AS (
    SELECT DISTINCT promoter, user_id FROM {{promo_user_match}} WHERE contact_full IS NOT NULL
), facts AS (
    SELECT promoter, 1 AS form, contact[-9:] AS number FROM promo_forms
    UNION ALL BY NAME
    SELECT promoter, contact AS first_number FROM won
    UNION ALL BY NAME
    SELECT promoter, signups.user_id, sold.user_id AS buyer, total
    FROM signups
    LEFT JOIN sold ON sold.user_id = signups.user_id
)
SELECT
    promoter,
    count(form) AS forms,
    count(DISTINCT number) AS numbers,
    count(DISTINCT first_number) AS first_numbers,
    count(DISTINCT user_id) AS users,
    count(DISTINCT buyer) AS buyers,
    coalesce(sum(total), 0) AS revenue
FROM facts
GROUP BY promoter
