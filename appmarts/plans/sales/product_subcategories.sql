SELECT
    _id AS product_id,
    subcategories.replace('["', '').replace('"]', '').string_split('","').unnest() AS subcategory_id
FROM {{not_deleted}}
