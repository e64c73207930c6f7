WITH both_apps AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, count(*) OVER (PARTITION BY app, event_name) AS named
    FROM (SELECT 'board' AS app, * FROM app_events UNION ALL SELECT 'shop', * FROM shop_events)
), entries AS (
    SELECT *, count(*) OVER (PARTITION BY id, p.key) AS times
    FROM (SELECT app, event_name, id, named, unnest(event_params) AS p FROM both_apps)
)
SELECT
    app, event_name, p.key AS param_key,
    count(DISTINCT id) AS events,
    count(DISTINCT id) FILTER (times > 1) AS doubled_events,
    count(DISTINCT id) / min(named) AS coverage,
    count(p.value.string_value) AS string_entries,
    count(p.value.int_value) AS int_entries,
    count(DISTINCT p.value.string_value) AS distinct_strings
FROM entries
WHERE p.key IS NOT NULL
GROUP BY ALL
