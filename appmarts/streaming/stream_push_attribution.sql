WITH kept AS {{sessions_of_all_shards}}
SELECT
    done.local_date, opened.utm_campaign, done.action,
    count(*) AS hits,
    count(DISTINCT done.user_pseudo_id) AS users
FROM kept AS done
JOIN kept AS opened USING (session_id)
WHERE done.action IS NOT NULL AND opened.is_push AND opened.event_timestamp < done.event_timestamp
GROUP BY ALL
