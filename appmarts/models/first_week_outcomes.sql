-- The new devices that are scored, and whether they bought after their first hour.
WITH aged AS (
    SELECT
        *,
        min(local_date) FILTER (event_name = 'first_open') OVER device AS start_date,
        event_timestamp - min(event_timestamp) FILTER (event_name = 'first_open') OVER device AS age
    FROM {{flat_shop_events}}
    WINDOW device AS (PARTITION BY user_pseudo_id)
)
SELECT
    user_pseudo_id, start_date,
    bool_or(event_name = 'purchase' AND age > 3600000000 AND age <= 604800000000) AS purchased
FROM aged
WHERE user_pseudo_id IS NOT NULL AND start_date BETWEEN '2021-12-03' AND '2022-01-02'
GROUP BY ALL
