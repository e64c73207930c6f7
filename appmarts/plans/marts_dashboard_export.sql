WITH shop_orders AS MATERIALIZED {{orders_replica_merge}}
SELECT mart, period, count(*) AS row_count
FROM (
    SELECT 'push_attribution_mart' AS mart, local_date AS period FROM {{push_attribution_mart}}
    UNION ALL SELECT 'user_attribution', NULL FROM {{user_attribution}}
    UNION ALL SELECT 'funnel_weekly', NULL FROM {{funnel_weekly}}
    UNION ALL SELECT 'rfm_snapshots', execution_date FROM {{rfm_snapshots}}
    UNION ALL SELECT 'sku_sales', week FROM {{sku_sales}}
)
GROUP BY ALL
