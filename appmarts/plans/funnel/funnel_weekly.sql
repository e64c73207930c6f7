SELECT
    week,
    nullif(COLUMNS('^welcome_offer|^first_purchase'), 0),
    COLUMNS('^showcase|^add_to_cart|^purchase_all'),
    rates.* EXCLUDE (week)
FROM {{funnel_counts}}
JOIN {{funnel_ratios}} AS rates USING (week)
