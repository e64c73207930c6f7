-- Every element of the line_items array of a delivered order, with its fields typed.
WITH parsed AS (
    SELECT *, json_extract(TRY_CAST(line_items AS JSON), '$[*]') AS listed FROM {{sold_orders}}
), elements AS (
    SELECT *, unnest(listed) AS element, generate_subscripts(listed, 1)::INT AS line_no FROM parsed
), scalars AS (
    SELECT
        *,
        [
            if(json_type(element, key) IN ('OBJECT', 'ARRAY'), NULL, element ->> key)
            FOR key IN [
                '$.product_id', '$.price_per_unit', '$.quantity',
                '$.cost_price', '$.sale', '$.source'
            ]
        ] AS texts
    FROM elements
), typed AS (
    SELECT
        *,
        [
            if(text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', text, NULL)::DOUBLE
            FOR text IN texts[2:4]
        ] AS numbers
    FROM scalars
)
SELECT
    typed.* EXCLUDE (line_items, listed, texts, numbers),
    texts[1] AS product_id,
    numbers[1] AS price_per_unit,
    numbers[2] AS quantity,
    numbers[3] AS cost_price,
    texts[5] AS sale,
    texts[6] AS source,
    coalesce(numbers[1] * numbers[2], 0) AS amount,
    products.sku
FROM typed
LEFT JOIN products ON products._id = texts[1]
