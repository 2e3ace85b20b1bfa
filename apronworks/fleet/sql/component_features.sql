-- One feature row per registered component, as of 2025-04-01.
SELECT c.component_id, c.component_type, c.maintenance_protocol, c.aircraft_id,
       count(reading_id) AS total_readings,
       count(*) FILTER (status = 'CRITICAL') AS critical_count,
       count(*) FILTER (status = 'WARNING') AS warning_count,
       count(*) FILTER (status = 'ADVISORY') AS advisory_count,
       count(*) FILTER (status = 'NORMAL') AS normal_count,
       avg(alert_severity_score) AS avg_severity,
       max(alert_severity_score) AS max_severity,
       min(alert_severity_score) AS min_severity,
       stddev_samp(alert_severity_score) AS std_severity,
       avg(pressure_psi) AS avg_pressure,
       avg(temp_c) AS avg_temp,
       max(reading_timestamp) AS last_reading,
       CAST(DATE '2025-04-01' - CAST(max(reading_timestamp) AS DATE) AS INTEGER) AS recency_days
FROM stg_components c LEFT JOIN stg_telemetry USING (component_id)
GROUP BY ALL
