SELECT user_id, promoter, submitted_at, media_source, install_time, form_wins
FROM {{weighed_touches}}
WHERE submitted_at IS NOT NULL AND install_time IS NOT NULL
