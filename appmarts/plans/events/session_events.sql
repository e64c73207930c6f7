-- The events that the batch push jobs see: those of the closed shards that have a session.
WITH app_events AS {{closed_shards}}
SELECT * FROM {{sessions_of_all_shards}} WHERE session_id IS NOT NULL
