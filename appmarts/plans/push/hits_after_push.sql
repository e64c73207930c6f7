WITH kept AS {{session_events}}
SELECT
    done.session_id, done.user_pseudo_id, done.platform, done.action,
    done.event_timestamp AS action_timestamp,
    opened.event_timestamp AS push_timestamp,
    opened.push_service, opened.utm_source, opened.utm_medium, opened.utm_campaign
FROM kept AS done
JOIN kept AS opened USING (session_id)
WHERE done.action IS NOT NULL AND opened.is_push AND push_timestamp < action_timestamp
