-- Rows that lack a required value.
SELECT 'stg_telemetry' AS relation, 'alert_severity_score' AS column_name, reading_id AS row_id
FROM stg_telemetry WHERE alert_severity_score IS NULL
UNION ALL
SELECT 'stg_order_items', 'order_id', id FROM raw_items WHERE order_id IS NULL
