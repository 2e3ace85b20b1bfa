-- Keys that occur more than once.
SELECT *, count(*) AS n
FROM (
    SELECT 'stg_telemetry' AS relation, 'reading_id' AS column_name, reading_id AS value FROM raw_telemetry
    UNION ALL SELECT 'stg_order_items', 'order_item_id', id FROM raw_items
    UNION ALL SELECT 'stg_supplies', 'supply_uuid', supply_uuid FROM supplies
)
GROUP BY ALL
HAVING count(value) > 1
