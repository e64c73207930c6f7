-- One source per user: the least of the tied ones.
SELECT user_id, created_at_user, min(media_source) AS media_source
FROM {{user_attribution}}
GROUP BY ALL
