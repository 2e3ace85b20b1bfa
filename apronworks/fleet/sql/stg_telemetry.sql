-- Typed readings with their JSON properties as columns.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(properties) THEN properties END AS doc
    FROM raw_telemetry
), measured AS (
    SELECT *, [
        CASE WHEN json_type(cell) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
               OR regexp_full_match(cell ->> '$', '[+-]?(\d+\.?\d*|\.\d+)')
             THEN CAST(cell ->> '$' AS DOUBLE) END
        FOR cell IN json_extract(doc -> '$.sensor_readings', [
            'pressure_psi', 'temp_c', 'flow_rate_gph', 'contamination_ppm', 'vibration_hz',
            'temp_reading_c', 'sensor_drift_pct', 'oil_pressure_psi', 'leakage_rate_ml_hr',
            'frequency_drift_hz'
        ])
    ] AS sensors
    FROM documents
)
SELECT reading_id, component_id, aircraft_id, component_type, status,
       CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN TRY_CAST(timestamp AS TIMESTAMP) END AS reading_timestamp,
       flight_hours_at_reading,
       sensors[1] AS pressure_psi,
       sensors[2] AS temp_c,
       sensors[3] AS flow_rate_gph,
       sensors[4] AS contamination_ppm,
       sensors[5] AS vibration_hz,
       sensors[6] AS temp_reading_c,
       sensors[7] AS sensor_drift_pct,
       sensors[8] AS oil_pressure_psi,
       sensors[9] AS leakage_rate_ml_hr,
       sensors[10] AS frequency_drift_hz,
       CAST(doc ->> '$.alert_severity_score' AS INTEGER) AS alert_severity_score,
       doc ->> '$.maintenance_protocol' AS maintenance_protocol,
       doc ->> '$.model' AS model,
       doc ->> '$.operator' AS operator,
       doc ->> '$.base_location' AS base_location
FROM measured
