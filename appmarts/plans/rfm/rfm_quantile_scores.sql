WITH buyers AS (
    SELECT
        user_id,
        (DATE '2021-12-18' - last_order_day)::INT AS days_idle,
        cnt_orders,
        round(total, 2) AS total
    FROM {{order_stats}}
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY days_idle DESC) - 1) // count(*) OVER ())::INT AS r,
    (1 + 5 * (rank() OVER (ORDER BY cnt_orders) - 1) // count(*) OVER ())::INT AS f,
    CASE WHEN total IS NOT NULL THEN
        1 + 5 * (rank() OVER (ORDER BY total NULLS LAST) - 1) // count(total) OVER ()
    END::INT AS m
FROM buyers
