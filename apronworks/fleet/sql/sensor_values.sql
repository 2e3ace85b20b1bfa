-- One row per reading and sensor. One empty reading is added, so that every sensor occurs.
SELECT status, sensor, value
FROM (SELECT * FROM stg_telemetry UNION ALL BY NAME SELECT NULL AS status)
UNPIVOT INCLUDE NULLS (value FOR sensor IN (
    pressure_psi, temp_c, flow_rate_gph, contamination_ppm, vibration_hz, temp_reading_c,
    sensor_drift_pct, oil_pressure_psi, leakage_rate_ml_hr, frequency_drift_hz
))
