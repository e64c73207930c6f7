WITH first_load AS (
    WITH app_events AS (SELECT * FROM app_events WHERE event_date <= '2022-01-06')
    SELECT * FROM {{push_attribution_unified}}
)
SELECT
    latest.*,
    CASE
        WHEN first_load.local_date IS NULL THEN 'new'
        WHEN first_load IS DISTINCT FROM latest THEN 'restated'
        ELSE 'same'
    END AS status
FROM {{push_attribution_unified}} AS latest
LEFT JOIN first_load
    ON latest.platform = first_load.platform
    AND latest.local_date = first_load.local_date
    AND latest.push_service IS NOT DISTINCT FROM first_load.push_service
    AND latest.utm_source IS NOT DISTINCT FROM first_load.utm_source
    AND latest.utm_medium IS NOT DISTINCT FROM first_load.utm_medium
    AND latest.utm_campaign IS NOT DISTINCT FROM first_load.utm_campaign
