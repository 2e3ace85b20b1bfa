-- The columns of the fleet and shop raw tables, in order.
SELECT 'raw_telemetry' AS table_name, row_number() OVER () AS place, * FROM (DESCRIBE raw_telemetry)
UNION ALL SELECT 'raw_aircraft', row_number() OVER (), * FROM (DESCRIBE raw_aircraft)
UNION ALL SELECT 'raw_components', row_number() OVER (), * FROM (DESCRIBE raw_components)
UNION ALL SELECT 'raw_customers', row_number() OVER (), * FROM (DESCRIBE raw_customers)
UNION ALL SELECT 'raw_stores', row_number() OVER (), * FROM (DESCRIBE raw_stores)
UNION ALL SELECT 'raw_products', row_number() OVER (), * FROM (DESCRIBE raw_products)
UNION ALL SELECT 'raw_supplies', row_number() OVER (), * FROM (DESCRIBE raw_supplies)
UNION ALL SELECT 'raw_orders', row_number() OVER (), * FROM (DESCRIBE raw_orders)
UNION ALL SELECT 'raw_items', row_number() OVER (), * FROM (DESCRIBE raw_items)
