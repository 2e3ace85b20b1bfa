-- Every reading with previous values and rolling figures. Numbering first fixes the order of copies.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY component_id ORDER BY reading_timestamp NULLS FIRST, reading_id
    ) AS number
    FROM stg_telemetry
)
SELECT reading_id, component_id, aircraft_id, component_type, reading_timestamp, status,
       pressure_psi, temp_c, flow_rate_gph, contamination_ppm, vibration_hz, temp_reading_c,
       sensor_drift_pct, oil_pressure_psi, leakage_rate_ml_hr, frequency_drift_hz,
       alert_severity_score, maintenance_protocol, model, operator, base_location,
       lag(pressure_psi) OVER series AS prev_pressure,
       lag(temp_c) OVER series AS prev_temp,
       lag(alert_severity_score) OVER series AS prev_severity,
       avg(pressure_psi) OVER (series ROWS 6 PRECEDING) AS pressure_7d_avg,
       avg(temp_c) OVER (series ROWS 6 PRECEDING) AS temp_7d_avg,
       stddev_samp(alert_severity_score) OVER (series ROWS 13 PRECEDING) AS severity_14d_std,
       CASE WHEN lag(status) OVER series IN ('WARNING', 'CRITICAL')
            THEN date_diff('minute', lag(reading_timestamp) OVER series, reading_timestamp)
       END AS minutes_since_last_alert,
       row_number() OVER (PARTITION BY component_id ORDER BY number DESC) AS recency_rank
FROM numbered
WINDOW series AS (PARTITION BY component_id ORDER BY number)
