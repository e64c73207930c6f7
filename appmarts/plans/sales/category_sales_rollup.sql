WITH shares AS (
    SELECT *, amount / count(*) OVER (PARTITION BY order_id, line_no) AS share
    FROM {{sold_lines}}
    LEFT JOIN {{product_category_lookup}} USING (product_id)
    WHERE created_at IS NOT NULL
)
SELECT
    CASE grouping(week, category, sub_category)
        WHEN 0 THEN 'sub_category' WHEN 1 THEN 'category' WHEN 3 THEN 'week' ELSE 'all'
    END AS level,
    week, category, sub_category,
    sum(share) AS revenue,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT user_id) AS buyers
FROM shares
GROUP BY ROLLUP (week, category, sub_category)
HAVING count(*) > 0
