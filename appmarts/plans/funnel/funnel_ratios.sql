WITH counts (week, shown, claimed, packs, packs_delivered, browsed, added, bought, received) AS
    {{funnel_counts}}
SELECT
    week,
    100 * nullif(claimed, 0) / nullif(shown, 0) AS wp_offer_to_click,
    100 * nullif(packs, 0) / nullif(claimed, 0) AS wp_click_to_purchase,
    100 * nullif(packs, 0) / nullif(shown, 0) AS wp_offer_to_purchase,
    100 * added / nullif(browsed, 0) AS main_to_add_cart,
    100 * bought / nullif(added, 0) AS add_cart_to_purchase,
    100 * bought / nullif(browsed, 0) AS main_to_purchase,
    100 * received / nullif(bought, 0) AS part_failed_delivered
FROM counts
