WITH accounts AS (
    SELECT
        _id AS user_id,
        right(phone, 9) AS number,
        (created_at < '2021-10-12') IS TRUE AND NOT EXISTS (
            FROM shop_orders AS own
            WHERE own.user_id = shop_users._id AND own.created_at >= '2021-10-12'
        ) AS dormant
    FROM shop_users
), stored AS (
    SELECT 'shop_users' AS table_name, _id AS user_id, email, first_name, last_name, phone
    FROM shop_users
    UNION ALL BY NAME
    SELECT 'rfm_snapshots' AS table_name, user_id, email, first_name, last_name, phone
    FROM {{rfm_snapshots}}
    UNION ALL BY NAME
    SELECT 'user_attribution' AS table_name, user_id, phone FROM {{user_attribution}}
), cells AS (
    SELECT table_name, column_name, value, dormant AS goes
    FROM (FROM stored JOIN accounts USING (user_id))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (email, first_name, last_name, phone))
    WHERE table_name != 'user_attribution' OR column_name = 'phone'
    UNION ALL
    SELECT 'promo_forms', 'contact', contact, (
        SELECT bool_and(dormant) FROM accounts WHERE number = right(contact, 9)
    ) IS TRUE
    FROM promo_forms
)
SELECT
    table_name, column_name,
    count(*) AS row_count,
    count(value) FILTER (NOT goes) AS remaining,
    count(value) FILTER (goes) AS erased
FROM cells
GROUP BY ALL
