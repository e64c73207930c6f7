SELECT
    execution_date, media_source, coalesce(type, 'no orders') AS type,
    count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY execution_date, media_source) AS share
FROM {{daily_accounts}}
JOIN {{single_sources}} USING (user_id)
LEFT JOIN {{rfm_snapshots}} USING (execution_date, user_id)
GROUP BY 1, 2, 3
