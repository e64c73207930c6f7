WITH bought AS (
    SELECT *, date - lag(date) OVER (PARTITION BY user_id, sku ORDER BY date) AS gap
    FROM (SELECT DISTINCT user_id, sku, date FROM {{sold_lines}})
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT
    sku,
    count(DISTINCT user_id) AS buyers,
    count(DISTINCT user_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
    count(gap) AS gaps,
    avg(gap) AS mean_gap,
    median(gap) AS median_gap
FROM bought
GROUP BY sku
