WITH reported AS (
    SELECT *, TRY_CAST(event_value AS JSON) -> 'af_customer_id' AS id
    FROM (
        SELECT 'ios' AS report, * FROM installs_ios
        UNION ALL
        SELECT 'android', * FROM installs_android
    )
)
SELECT
    event_time, event_name,
    if(json_type(id) IN ('OBJECT', 'ARRAY'), NULL, id ->> '$') AS customer_id,
    report, install_time, media_source, channel, campaign
FROM reported
