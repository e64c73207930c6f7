WITH members AS (
    SELECT
        *,
        timezone('Asia/Dubai', timezone('UTC', created_at_user))::DATE AS signed_up,
        time_bucket(INTERVAL 7 DAY, signed_up, DATE '2021-01-03') AS cohort_week,
        count(*) OVER (PARTITION BY media_source, cohort_week) AS cohort_users
    FROM {{single_sources}}
), weekly AS (
    SELECT
        media_source, cohort_week, ((week - cohort_week) // 7)::INT AS week_no, cohort_users,
        count(DISTINCT user_id) AS buyers,
        sum(coalesce(total, 0)) AS revenue
    FROM members
    JOIN {{sold_orders}} USING (user_id)
    WHERE week >= cohort_week
    GROUP BY ALL
)
SELECT
    *,
    sum(revenue) OVER (PARTITION BY media_source, cohort_week ORDER BY week_no) / cohort_users
        AS cumulative_per_user
FROM weekly
