WITH islands AS (
    SELECT
        *,
        execution_date - row_number() OVER (PARTITION BY user_id, type ORDER BY execution_date)::INT
            AS island
    FROM {{rfm_snapshots}}
)
SELECT
    user_id,
    min(execution_date) AS valid_from,
    max(execution_date) AS valid_to,
    type,
    lag(type) OVER (PARTITION BY user_id ORDER BY min(execution_date)) AS previous_type,
    count(*)::INT AS days,
    valid_to = '2021-12-18' AS is_current
FROM islands
GROUP BY user_id, type, island
