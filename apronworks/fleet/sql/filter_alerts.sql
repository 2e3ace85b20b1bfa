-- The 2024 alerts of hydraulic pumps under the standard protocol.
SELECT reading_id, component_id, aircraft_id, reading_timestamp, status, alert_severity_score,
       pressure_psi, temp_c
FROM stg_telemetry
WHERE status IN ('WARNING', 'CRITICAL')
  AND component_type = 'hydraulic_pump'
  AND maintenance_protocol = 'standard'
  AND year(reading_timestamp) = 2024
