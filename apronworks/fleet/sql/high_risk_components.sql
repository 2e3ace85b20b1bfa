-- Severity and alerts per component and reported attributes.
SELECT component_id, aircraft_id, component_type, model, operator, maintenance_protocol,
       max(alert_severity_score) AS max_severity,
       avg(alert_severity_score) AS avg_severity,
       count(*) FILTER (status = 'CRITICAL') AS critical_count,
       count(*) FILTER (status = 'WARNING') AS warning_count
FROM stg_telemetry
GROUP BY ALL
