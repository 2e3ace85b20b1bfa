-- Each registered component's time to its first alert.
SELECT c.component_id, c.component_type, c.aircraft_id, c.install_date,
       CAST(min(reading_timestamp) FILTER (status IN ('WARNING', 'CRITICAL')) AS DATE) AS first_alert_date,
       CAST(first_alert_date - c.install_date AS INTEGER) AS days_to_failure,
       CAST(date_diff('month', c.install_date, first_alert_date) AS INTEGER) AS months_to_failure,
       CAST(first_alert_date IS NULL AS INTEGER) AS censored
FROM stg_components c LEFT JOIN stg_telemetry USING (component_id)
GROUP BY c.component_id, c.component_type, c.aircraft_id, c.install_date
