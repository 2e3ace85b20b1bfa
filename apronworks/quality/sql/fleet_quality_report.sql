-- The failure count of each fleet check.
WITH key_columns(relation, subject, ids) AS (
    SELECT 'stg_telemetry', 'reading_id', list(reading_id) FROM stg_telemetry
    UNION ALL SELECT 'sensor_trends', 'reading_id', list(reading_id) FROM sensor_trends
    UNION ALL SELECT 'stg_aircraft', 'aircraft_id', list(aircraft_id) FROM stg_aircraft
    UNION ALL SELECT 'stg_components', 'component_id', list(component_id) FROM stg_components
), counted(relation, kind, subject, failures) AS (
    SELECT relation, 'unique', subject,
           (SELECT count(*) FROM (SELECT id FROM unnest(ids) t(id) GROUP BY id HAVING count(id) > 1))
    FROM key_columns
    UNION ALL
    SELECT relation, 'not_null', subject, (SELECT count(*) - count(id) FROM unnest(ids) t(id))
    FROM key_columns
    UNION ALL
    SELECT 'stg_telemetry', 'not_null', 'alert_severity_score', count(*) - count(alert_severity_score)
    FROM stg_telemetry
    UNION ALL
    SELECT 'stg_telemetry', 'accepted_values', 'status', count(*) FROM unknown_statuses
    UNION ALL
    SELECT 'stg_components', 'relationship', 'aircraft_id', count(aircraft_id)
    FROM stg_components ANTI JOIN stg_aircraft USING (aircraft_id)
)
SELECT *, failures = 0 AS passed FROM counted
