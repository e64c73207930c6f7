SELECT
    _id AS order_id,
    contains(line_items, '5eed00000000000000c0ffee') IS TRUE AS with_pack,
    (state = 'delivered') IS TRUE AS delivered
FROM shop_orders
