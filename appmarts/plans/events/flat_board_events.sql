-- Every board event with its local date and what it means to the push marts.
SELECT
    *,
    timezone('Asia/Almaty', timezone('UTC', make_timestamp(event_timestamp)))::DATE AS local_date,
    platform IN ('ANDROID', 'IOS')
        AND app_id IN ('example.board', 'example.board.seller')
        AND app_version NOT LIKE '%debug%' AS is_production,
    (event_name = 'deeplink' AND (after_push = '1' OR link ^@ 'boardapp:')) IS TRUE AS is_push,
    CASE after_push WHEN '1' THEN 'AppMetrica' WHEN '0' THEN 'OneSignal_' END AS push_service,
    CASE event_name
        WHEN 'view_ad' THEN 'view_ad'
        WHEN 'phone_show' THEN 'phone'
        WHEN 'message_send' THEN if(message_source = 'advert', 'message', NULL)
        WHEN 'new_advert_success' THEN 'new_ad'
    END AS action,
    (action IN ('phone', 'message')) IS TRUE AS is_contact
FROM {{event_params_extract}}
