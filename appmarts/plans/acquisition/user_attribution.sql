SELECT
    user_id, created_at_user, phone,
    if(form_wins AND promoter IS NOT NULL, submitted_at, install_time) AS install_time,
    if(
        promoter IS NULL,
        coalesce(media_source, 'Organic'),
        if(form_wins, 'Offline_Promo_Base', media_source)
    ) AS media_source,
    if(form_wins, coalesce(your_area, campaign), campaign) AS campaign,
    if(form_wins, coalesce(your_squad, channel), channel) AS channel
FROM {{weighed_touches}}
