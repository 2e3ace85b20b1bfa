-- The failure count of each shop check.
WITH key_columns(relation, subject, ids) AS (
    SELECT 'stg_customers', 'customer_id', list(customer_id) FROM stg_customers
    UNION ALL SELECT 'stg_locations', 'location_id', list(location_id) FROM locations
    UNION ALL SELECT 'stg_products', 'product_id', list(product_id) FROM products
    UNION ALL SELECT 'stg_supplies', 'supply_uuid', list(supply_uuid) FROM supplies
    UNION ALL SELECT 'stg_orders', 'order_id', list(order_id) FROM stg_orders
    UNION ALL SELECT 'stg_order_items', 'order_item_id', list(order_item_id) FROM stg_order_items
    UNION ALL SELECT 'order_items_mart', 'order_item_id', list(order_item_id) FROM order_items_mart
    UNION ALL SELECT 'orders_mart', 'order_id', list(order_id) FROM orders_mart
    UNION ALL SELECT 'customers_mart', 'customer_id', list(customer_id) FROM customers_mart
), counted(relation, kind, subject, failures) AS (
    SELECT relation, 'unique', subject,
           (SELECT count(*) FROM (SELECT id FROM unnest(ids) t(id) GROUP BY id HAVING count(id) > 1))
    FROM key_columns
    UNION ALL
    SELECT relation, 'not_null', subject, (SELECT count(*) - count(id) FROM unnest(ids) t(id))
    FROM key_columns
    UNION ALL
    SELECT 'stg_order_items', 'not_null', 'order_id', count(*) - count(order_id) FROM stg_order_items
    UNION ALL
    SELECT 'stg_order_items', 'relationship', 'order_id', count(order_id)
    FROM stg_order_items ANTI JOIN stg_orders USING (order_id)
    UNION ALL
    SELECT 'order_items_mart', 'relationship', 'order_id', count(order_id)
    FROM order_items_mart ANTI JOIN orders_mart USING (order_id)
    UNION ALL
    SELECT 'orders_mart', 'relationship', 'customer_id', count(customer_id)
    FROM orders_mart ANTI JOIN stg_customers USING (customer_id)
    UNION ALL
    SELECT 'customers_mart', 'accepted_values', 'customer_type', count(DISTINCT customer_type)
    FROM customers_mart WHERE customer_type NOT IN ('new', 'returning')
    UNION ALL
    SELECT checked, 'expression', name, (SELECT count(*) FROM unbalanced_amounts WHERE rule = name)
    FROM (VALUES ('stg_orders', 'total_less_tax'),
                 ('orders_mart', 'items_match_subtotal'),
                 ('orders_mart', 'total_adds_up'),
                 ('customers_mart', 'lifetime_adds_up')) rules(checked, name)
)
SELECT *, failures = 0 AS passed FROM counted
