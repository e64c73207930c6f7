WITH beginnings AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM order_changes)
    WHERE NOT __hevo__marked_deleted AND state IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY _id ORDER BY change_seq)
), moved AS (
    SELECT
        location_id,
        lag(state) OVER history AS from_state,
        state AS to_state,
        (epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER history) / 1e6 AS took
    FROM beginnings
    WINDOW history AS (PARTITION BY _id ORDER BY change_seq)
)
SELECT
    location_id, from_state, to_state,
    count(*) AS moves,
    avg(took) AS mean_seconds,
    list(took ORDER BY took)[(count(*) * 50 + 99) // 100] AS p50_seconds,
    list(took ORDER BY took)[(count(*) * 90 + 99) // 100] AS p90_seconds
FROM moved
WHERE from_state IS NOT NULL
GROUP BY ALL
