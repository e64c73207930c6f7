WITH shop_orders AS MATERIALIZED {{orders_replica_merge}}
SELECT * FROM {{sku_sales}}
