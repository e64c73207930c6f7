WITH fits AS (
    SELECT
        product_id,
        count(*) AS lines,
        count(DISTINCT price_per_unit) AS prices,
        regr_slope(ln(quantity), ln(price_per_unit)) AS elasticity,
        regr_intercept(ln(quantity), ln(price_per_unit)) AS intercept
    FROM {{sold_lines}}
    WHERE product_id IS NOT NULL AND price_per_unit > 0 AND quantity > 0
    GROUP BY product_id
    HAVING lines >= 10 AND prices >= 2
)
SELECT
    product_id, lines, prices,
    if(abs(elasticity) < 1e-9, 0, elasticity) AS elasticity,
    if(abs(intercept) < 1e-9, 0, intercept) AS intercept
FROM fits
