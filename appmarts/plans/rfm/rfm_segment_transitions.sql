WITH moves AS (
    SELECT
        execution_date,
        lag(type, 1, 'new') OVER (PARTITION BY user_id ORDER BY execution_date) AS from_type,
        type AS to_type
    FROM {{rfm_snapshots}}
)
SELECT
    *,
    count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY execution_date, from_type) AS share
FROM moves
WHERE execution_date >= '2021-11-01'
GROUP BY execution_date, from_type, to_type
