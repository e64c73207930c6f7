SELECT
    event_date, user_pseudo_id, event_timestamp, platform, event_name,
    app_info.id AS app_id,
    app_info.version AS app_version,
    [p FOR p IN event_params IF p.key = 'after_push'][1].value.string_value AS after_push,
    [p FOR p IN event_params IF p.key = 'link'][1].value.string_value AS link,
    [p FOR p IN event_params IF p.key = 'utm_source'][1].value.string_value AS utm_source,
    [p FOR p IN event_params IF p.key = 'utm_medium'][1].value.string_value AS utm_medium,
    [p FOR p IN event_params IF p.key = 'utm_campaign'][1].value.string_value AS utm_campaign,
    [p FOR p IN event_params IF p.key = 'message_source'][1].value.string_value AS message_source
FROM app_events
