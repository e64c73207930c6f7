WITH restated AS (
    WITH shop_orders AS {{orders_replica_merge}}
    SELECT * FROM {{rfm_snapshots}}
)
SELECT
    execution_date, user_id,
    if(original.type IS NULL, 'added', if(restated.type IS NULL, 'removed', 'changed')) AS change,
    original.type AS old_type,
    restated.type AS new_type,
    original.cnt_orders AS old_cnt_orders,
    restated.cnt_orders AS new_cnt_orders,
    original.total AS old_total,
    restated.total AS new_total
FROM {{rfm_snapshots}} AS original
FULL JOIN restated USING (execution_date, user_id)
WHERE original IS DISTINCT FROM restated
