-- Size, columns, null cells and time range of the raw tables that grow.
WITH order_times AS (
    SELECT CASE WHEN regexp_full_match(ordered_at, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                THEN TRY_CAST(ordered_at AS TIMESTAMP) END AS moment
    FROM raw_orders
), sizes(table_name, row_count, earliest, latest) AS (
    SELECT 'raw_telemetry', count(*), min(reading_timestamp), max(reading_timestamp) FROM stg_telemetry
    UNION ALL SELECT 'raw_aircraft', count(*), min(install_date), max(install_date) FROM stg_aircraft
    UNION ALL SELECT 'raw_components', count(*), min(install_date), max(install_date) FROM stg_components
    UNION ALL SELECT 'raw_items', count(*), NULL, NULL FROM raw_items
    UNION ALL SELECT 'raw_customers', count(*), NULL, NULL FROM raw_customers
    UNION ALL SELECT 'raw_orders', count(*), min(moment), max(moment) FROM order_times
)
SELECT table_name, row_count,
       CAST(count(*) AS INTEGER) AS column_count,
       string_agg(column_name, ',' ORDER BY place) AS column_names,
       (SELECT count(*) FROM raw_cells c WHERE c.table_name = s.table_name AND value IS NULL)
           AS missing_cells,
       earliest, latest
FROM sizes s JOIN raw_columns USING (table_name)
GROUP BY table_name, row_count, earliest, latest
