-- Every cell of the fleet and shop raw tables, as text.
SELECT 'raw_telemetry' AS table_name, *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_telemetry)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_aircraft', *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_aircraft)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_components', *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_components)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_customers', *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_customers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_stores', *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_stores)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_products', *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_products)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_supplies', *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_supplies)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_orders', *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_orders)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_items', *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_items)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
