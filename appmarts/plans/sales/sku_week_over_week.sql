WITH used AS (
    SELECT * FROM {{sold_lines}} WHERE sku IS NOT NULL AND date IS NOT NULL
), shown AS (
    SELECT sku, date, quantity, amount, TRUE AS is_own FROM used
    UNION ALL
    SELECT sku, date + 7, quantity, amount, FALSE FROM used
)
SELECT
    sku, date,
    coalesce(sum(quantity) FILTER (is_own), 0) AS units,
    coalesce(sum(amount) FILTER (is_own), 0) AS revenue,
    coalesce(sum(quantity) FILTER (NOT is_own), 0) AS previous_units,
    coalesce(sum(amount) FILTER (NOT is_own), 0) AS previous_revenue,
    revenue / nullif(previous_revenue, 0) AS revenue_ratio
FROM shown
WHERE date <= (SELECT max(date) FROM used)
GROUP BY sku, date
