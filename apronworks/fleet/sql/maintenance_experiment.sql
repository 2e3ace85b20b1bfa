-- Readings of registered components by the protocol and type that they name.
SELECT maintenance_protocol, component_type,
       count(DISTINCT component_id) AS total_components,
       count(DISTINCT component_id) FILTER (status = 'CRITICAL') AS critical_failures,
       count(DISTINCT component_id) FILTER (status = 'WARNING') AS warnings,
       avg(alert_severity_score) AS avg_severity,
       avg(CAST(reading_timestamp AS DATE) - install_date) AS avg_component_age_days
FROM stg_telemetry JOIN (SELECT component_id, install_date FROM stg_components) USING (component_id)
GROUP BY ALL
