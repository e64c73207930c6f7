WITH named AS (
    SELECT *, translate(TRY_CAST(title AS JSON) ->> 'en', '"', '') AS name FROM categories
)
SELECT
    own._id AS category_id,
    if(above._id IS NULL, NULL, own.name) AS sub_category,
    if(above._id IS NULL, own.name, above.name) AS category
FROM named AS own
LEFT JOIN named AS above ON above._id = own.parent_id AND above.title IS NOT NULL
WHERE NOT own.__hevo__marked_deleted
