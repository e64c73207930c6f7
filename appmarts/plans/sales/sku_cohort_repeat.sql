WITH cohorts AS (
    SELECT *, min(week) OVER (PARTITION BY user_id, sku) AS first_sku_week
    FROM {{sold_lines}}
    WHERE sku IS NOT NULL AND user_id IS NOT NULL AND week IS NOT NULL
), counted AS (
    SELECT
        sku, first_sku_week, ((week - first_sku_week) // 7)::INT AS week_no,
        count(DISTINCT user_id) AS buyers
    FROM cohorts
    GROUP BY ALL
)
SELECT
    *,
    first(buyers) OVER (PARTITION BY sku, first_sku_week ORDER BY week_no) AS cohort_buyers,
    buyers / cohort_buyers AS repeat_rate
FROM counted
