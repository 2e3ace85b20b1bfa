-- The first twenty readings in time order.
SELECT CAST(row_number() OVER (ORDER BY reading_timestamp NULLS LAST, reading_id) AS INTEGER) AS position,
       reading_id, component_id, reading_timestamp, status, alert_severity_score
FROM stg_telemetry
QUALIFY position <= 20
