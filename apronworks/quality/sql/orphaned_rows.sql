-- Rows that name an unknown parent.
SELECT *
FROM (
    SELECT 'stg_components' AS relation, 'aircraft_id' AS column_name, component_id AS row_id,
           aircraft_id AS value
    FROM stg_components ANTI JOIN stg_aircraft USING (aircraft_id)
    UNION ALL
    SELECT 'stg_order_items', 'order_id', order_item_id, order_id
    FROM stg_order_items ANTI JOIN stg_orders USING (order_id)
    UNION ALL
    SELECT 'orders_mart', 'customer_id', order_id, customer_id
    FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
)
WHERE value IS NOT NULL
