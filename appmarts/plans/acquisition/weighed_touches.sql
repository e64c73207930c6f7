-- Each user's form and install, and whether the form would win.
SELECT
    *,
    (submitted_at::DATE >= install_time::DATE AND media_source IS DISTINCT FROM 'restricted')
        IS NOT TRUE AS form_wins
FROM {{install_join}}
