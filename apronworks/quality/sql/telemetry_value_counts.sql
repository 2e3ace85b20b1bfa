-- The values of each categorical telemetry column, most frequent first.
SELECT column_name, value, count(*) AS n,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS position
FROM stg_telemetry UNPIVOT (value FOR column_name IN (
    status, component_type, maintenance_protocol, model, operator, base_location
))
GROUP BY column_name, value
