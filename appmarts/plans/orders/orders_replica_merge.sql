WITH latest AS (SELECT DISTINCT ON (_id) * FROM order_changes ORDER BY change_seq DESC)
SELECT * FROM shop_orders ANTI JOIN latest USING (_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, __hevo__marked_deleted) FROM latest WHERE NOT __hevo__marked_deleted
