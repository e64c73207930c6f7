SELECT _id AS product_id, sku, subcategory_id, sub_category, category
FROM products
LEFT JOIN {{product_subcategories}} ON product_id = _id
LEFT JOIN {{category_hierarchy}} ON category_id = subcategory_id
