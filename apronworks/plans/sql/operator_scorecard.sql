-- Readings, aircraft, alerts and severity per registered operator and month.
SELECT a.operator, CAST(date_trunc('month', reading_timestamp) AS DATE) AS month,
       count(*) AS readings,
       count(DISTINCT aircraft_id) AS aircraft_reporting,
       count(*) FILTER (status IN ('WARNING', 'CRITICAL')) AS alerts,
       alerts / readings AS alert_rate,
       avg(alert_severity_score) AS avg_severity
FROM stg_telemetry JOIN stg_aircraft a USING (aircraft_id)
WHERE reading_timestamp IS NOT NULL
GROUP BY a.operator, month
