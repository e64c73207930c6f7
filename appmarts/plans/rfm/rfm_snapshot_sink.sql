SELECT
    execution_date, type,
    count(*) AS users,
    sum(cnt_orders)::BIGINT AS cnt_orders,
    sum(total)::BIGINT AS total,
    if(execution_date <= '2021-11-20', 1, if(execution_date = '2021-12-18', 3, 2)) AS written_by
FROM {{rfm_snapshots}}
GROUP BY ALL
