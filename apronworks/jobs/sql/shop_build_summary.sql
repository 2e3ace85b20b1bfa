-- The size and checks of each published shop relation.
WITH published(relation, layer, row_count) AS (
    SELECT 'stg_customers', 'staging', count(*) FROM stg_customers
    UNION ALL SELECT 'stg_orders', 'staging', count(*) FROM stg_orders
    UNION ALL SELECT 'stg_order_items', 'staging', count(*) FROM stg_order_items
    UNION ALL SELECT 'stg_locations', 'staging', count(*) FROM locations
    UNION ALL SELECT 'stg_products', 'staging', count(*) FROM products
    UNION ALL SELECT 'stg_supplies', 'staging', count(*) FROM supplies
    UNION ALL SELECT 'locations_mart', 'marts', count(*) FROM locations
    UNION ALL SELECT 'products_mart', 'marts', count(*) FROM products
    UNION ALL SELECT 'supplies_mart', 'marts', count(*) FROM supplies
    UNION ALL SELECT 'order_items_mart', 'marts', count(*) FROM order_items_mart
    UNION ALL SELECT 'orders_mart', 'marts', count(*) FROM orders_mart
    UNION ALL SELECT 'customers_mart', 'marts', count(*) FROM customers_mart
)
SELECT relation, layer, if(layer = 'marts', 'table', 'view') AS materialized, row_count,
       count(passed) AS checks_run, count(*) FILTER (NOT passed) AS checks_failed
FROM published LEFT JOIN shop_quality_report USING (relation)
GROUP BY relation, layer, row_count
