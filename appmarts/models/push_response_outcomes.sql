-- The push opens that are scored, and whether a contact followed.
SELECT DISTINCT user_pseudo_id, event_timestamp AS push_timestamp, delay IS NOT NULL AS contacted
FROM {{push_delays}}
WHERE local_date >= '2021-12-19'
