WITH flat AS {{flat_shop_events}}, cohorts AS (
    SELECT
        user_pseudo_id,
        min(first_touch_week) AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_devices
    FROM flat
    WHERE user_pseudo_id IS NOT NULL
    GROUP BY user_pseudo_id
)
SELECT
    cohort_week, ((week - cohort_week) // 7)::INT AS week_no, cohort_devices,
    count(DISTINCT user_pseudo_id) AS active,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'purchase') AS purchasers,
    active / cohort_devices AS retention
FROM flat
JOIN cohorts USING (user_pseudo_id)
WHERE week >= cohort_week
GROUP BY 1, 2, 3
