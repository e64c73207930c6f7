SELECT
    platform, push_service, local_date, utm_source, utm_medium, utm_campaign,
    sum(COLUMNS('_(users|hits)$'))::BIGINT
FROM {{push_attribution_mart}}
GROUP BY ALL
