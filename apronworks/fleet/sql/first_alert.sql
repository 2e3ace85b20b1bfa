-- Each component's first alert per type and aircraft.
SELECT component_id, component_type, aircraft_id,
       min(reading_timestamp) AS first_alert_time,
       CAST(min(reading_timestamp) AS DATE) AS first_alert_date
FROM stg_telemetry
WHERE status IN ('WARNING', 'CRITICAL')
GROUP BY ALL
