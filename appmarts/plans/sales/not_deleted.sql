SELECT _id, sku, subcategories FROM products WHERE NOT __hevo__marked_deleted
