-- Every raw row that is set aside before a build, with the first reason that applies.
WITH readings AS (
    SELECT reading_id,
           CASE WHEN row_number() OVER (PARTITION BY reading_id) > 1 THEN 'copy'
                WHEN status NOT IN ('NORMAL', 'ADVISORY', 'WARNING', 'CRITICAL') THEN 'bad_status'
                WHEN alert_severity_score IS NULL THEN 'no_severity' END AS reason
    FROM stg_telemetry
), supply_rows AS (
    SELECT id,
           CASE WHEN row_number() OVER (PARTITION BY id, name, cost, perishable, sku) > 1 THEN 'copy'
                WHEN count(DISTINCT (name, cost, perishable)) OVER (PARTITION BY id, sku) > 1 THEN 'conflict'
           END AS reason
    FROM raw_supplies
), prices AS (
    SELECT order_id, sum(price) AS price
    FROM (SELECT DISTINCT * FROM raw_items) JOIN raw_products USING (sku)
    GROUP BY order_id
), order_rows AS (
    SELECT id,
           CASE WHEN customer IS NOT NULL AND customer NOT IN (SELECT id FROM raw_customers)
                    THEN 'unknown_customer'
                WHEN (order_total = subtotal + tax_paid) IS NOT TRUE THEN 'bad_total'
                WHEN price <> subtotal THEN 'items_differ' END AS reason
    FROM raw_orders LEFT JOIN prices ON id = order_id
), item_rows AS (
    SELECT i.id,
           CASE WHEN row_number() OVER (PARTITION BY i.id, order_id, sku) > 1 THEN 'copy'
                WHEN o.id IS NULL THEN 'no_order'
                WHEN o.reason IS NOT NULL THEN 'order_set_aside' END AS reason
    FROM raw_items i LEFT JOIN order_rows o ON order_id = o.id
), judged (table_name, row_id, reason) AS (
    SELECT 'raw_telemetry', * FROM readings
    UNION ALL
    SELECT 'raw_components', component_id, 'unknown_aircraft' FROM raw_components
    WHERE aircraft_id IS NOT NULL AND aircraft_id NOT IN (SELECT aircraft_id FROM raw_aircraft)
    UNION ALL SELECT 'raw_supplies', * FROM supply_rows
    UNION ALL SELECT 'raw_orders', * FROM order_rows
    UNION ALL SELECT 'raw_items', * FROM item_rows
)
SELECT * FROM judged WHERE reason IS NOT NULL
