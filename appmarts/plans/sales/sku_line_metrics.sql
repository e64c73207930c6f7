SELECT
    order_id, line_no, product_id,
    if(line.quantity = floor(line.quantity), TRY_CAST(line.quantity AS BIGINT), NULL) AS quantity,
    cost_price,
    price_per_unit AS pseudo_price_per_unit,
    price_per_unit * line.quantity AS total_pseudo_price_per_unit,
    cost_price * line.quantity AS total_cost_price_per_unit,
    price_per_unit - cost_price AS pseudo_margin,
    (sale IS NOT NULL)::INT AS sale_flg,
    (promo IS NOT NULL)::INT AS promo_flg
FROM {{sold_lines}} AS line
