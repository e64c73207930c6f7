SELECT
    sold.order_id, sold.local_time AS created_at, sold.date, sold.week, sold.date + 7 AS prev_week,
    receipt.number_order,
    min(sold.week) OVER (PARTITION BY sold.user_id, item.sku) AS first_sku_week,
    item.sku, sold.order_num, sold.user_id, item.sub_category, item.category, line.location_code,
    money.pseudo_price_per_unit, money.quantity, money.total_pseudo_price_per_unit,
    money.cost_price, money.total_cost_price_per_unit,
    history.preceding_date_purchase,
    if(history.preceding_date_purchase IS NULL, 'New', 'Repeat') AS repeat_purchase_flg,
    money.pseudo_margin,
    coalesce(money.sale_flg, 0) AS sale_flg,
    sold.promo,
    (sold.promo IS NOT NULL)::INT AS promo_flg,
    line.source
FROM {{order_lines_exploded}} AS line
JOIN {{sold_orders}} AS sold ON sold.order_id = line.order_id
JOIN {{previous_purchase}} AS history
    ON history.order_id = line.order_id AND history.line_no IS NOT DISTINCT FROM line.line_no
LEFT JOIN {{sku_line_metrics}} AS money
    ON money.order_id = line.order_id AND money.line_no = line.line_no
LEFT JOIN {{order_sequence}} AS receipt ON receipt.order_num = sold.order_num
LEFT JOIN {{product_category_lookup}} AS item ON item.product_id = line.product_id
