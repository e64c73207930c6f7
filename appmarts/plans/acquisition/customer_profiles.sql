WITH bought AS (
    SELECT * FROM {{sold_lines}} WHERE date <= '2021-12-18'
), favourites AS (
    SELECT DISTINCT ON (user_id) user_id, category AS favourite_category
    FROM bought
    JOIN (SELECT DISTINCT product_id, category FROM {{product_category_lookup}}) USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY user_id, category
    ORDER BY count(*) DESC, category
)
SELECT
    user_id, email, phone, type, cnt_orders, total, media_source,
    (SELECT count(DISTINCT product_id) FROM bought WHERE bought.user_id = buyer.user_id)
        AS products,
    favourite_category
FROM {{rfm_snapshots}} AS buyer
JOIN {{single_sources}} USING (user_id)
LEFT JOIN favourites USING (user_id)
WHERE execution_date = '2021-12-18'
