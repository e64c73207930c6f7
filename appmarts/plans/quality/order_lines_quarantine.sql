SELECT
    order_id,
    NULL::INT AS line_no,
    CASE
        WHEN line_items IS NULL OR json_type(TRY_CAST(line_items AS JSON)) = 'ARRAY' THEN 'no_lines'
        ELSE 'malformed'
    END AS reason
FROM {{sold_orders}}
ANTI JOIN {{sold_lines}} USING (order_id)
UNION ALL
SELECT
    order_id,
    line_no,
    CASE
        WHEN product_id IS NULL THEN 'no_product'
        WHEN product_id NOT IN (SELECT _id FROM products) THEN 'unknown_product'
        WHEN price_per_unit IS NULL THEN 'bad_price'
        WHEN quantity IS NULL OR quantity <> floor(quantity) THEN 'bad_quantity'
        WHEN cost_price IS NULL AND json_type(element, '$.cost_price') <> 'NULL' THEN 'bad_cost'
    END AS reason
FROM {{sold_lines}}
WHERE reason IS NOT NULL
