WITH selling AS (
    SELECT location_id, sku, sum(amount) AS revenue
    FROM {{sold_lines}}
    WHERE sku IS NOT NULL
    GROUP BY ALL
    HAVING revenue > 0
)
SELECT
    *,
    row_number() OVER ranking::INT AS place,
    sum(revenue) OVER ranking / sum(revenue) OVER store AS cumulative_share,
    CASE
        WHEN 100 * (sum(revenue) OVER ranking - revenue) < 80 * sum(revenue) OVER store THEN 'A'
        WHEN 100 * (sum(revenue) OVER ranking - revenue) < 95 * sum(revenue) OVER store THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM selling
WINDOW
    store AS (PARTITION BY location_id),
    ranking AS (PARTITION BY location_id ORDER BY revenue DESC, sku)
