-- A relation is skipped if any of its ancestors has a failed check.
WITH RECURSIVE relations AS (
    SELECT * FROM fleet_build_summary UNION ALL SELECT * FROM shop_build_summary
), edges AS (
    SELECT child, unnest(parents) AS parent
    FROM (VALUES ('sensor_trends', ['stg_telemetry']),
                 ('degradation_funnel', ['sensor_trends']),
                 ('component_survival', ['sensor_trends', 'stg_components']),
                 ('maintenance_experiment', ['sensor_trends', 'stg_components']),
                 ('locations_mart', ['stg_locations']),
                 ('products_mart', ['stg_products']),
                 ('supplies_mart', ['stg_supplies']),
                 ('order_items_mart', ['stg_order_items', 'stg_orders', 'stg_products', 'stg_supplies']),
                 ('orders_mart', ['stg_orders', 'order_items_mart']),
                 ('customers_mart', ['stg_customers', 'orders_mart'])) lineage(child, parents)
), skipped AS (
    SELECT child FROM edges JOIN relations ON relation = parent WHERE checks_failed > 0
    UNION
    SELECT edges.child FROM edges JOIN skipped ON skipped.child = edges.parent
)
SELECT relation, if(checks_failed > 0, 'failed', 'passed') AS outcome, row_count, checks_failed
FROM relations ANTI JOIN skipped ON child = relation
UNION ALL
SELECT child, 'skipped', NULL, NULL FROM skipped
