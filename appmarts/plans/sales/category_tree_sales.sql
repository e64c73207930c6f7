WITH RECURSIVE live AS (
    SELECT * FROM categories WHERE NOT __hevo__marked_deleted
), upward (origin, reached) AS (
    SELECT _id, _id FROM live
    UNION
    SELECT origin, parent._id
    FROM upward
    JOIN live AS child ON child._id = reached
    JOIN live AS parent ON parent._id = child.parent_id
), members AS (
    SELECT DISTINCT product._id AS product_id, reached
    FROM {{not_deleted}} AS product
    JOIN upward ON list_contains(TRY_CAST(subcategories AS JSON) ->> '$[*]', origin)
)
SELECT
    live._id AS category_id,
    (SELECT count(*) - 1 FROM upward WHERE origin = live._id)::INT AS ancestors,
    count(DISTINCT product_id) AS products,
    count(line_no) AS lines,
    coalesce(sum(amount), 0) AS revenue
FROM live
LEFT JOIN members ON reached = live._id
LEFT JOIN {{sold_lines}} USING (product_id)
GROUP BY live._id
