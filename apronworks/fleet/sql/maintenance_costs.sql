-- Each aircraft's cost in 2024.
SELECT aircraft_id,
       500 * count(*) FILTER (status = 'ADVISORY')
           + 5000 * count(*) FILTER (status = 'WARNING')
           + 25000 * count(*) FILTER (status = 'CRITICAL') AS annual_maintenance_cost,
       count(DISTINCT reading_id) FILTER (status = 'CRITICAL') AS unplanned_events,
       count(DISTINCT reading_id) FILTER (status = 'WARNING') AS warning_events,
       avg(alert_severity_score) AS avg_severity,
       CASE WHEN annual_maintenance_cost = 0 THEN 'No Cost'
            WHEN annual_maintenance_cost <= 5000 THEN 'Low'
            WHEN annual_maintenance_cost <= 50000 THEN 'Medium'
            ELSE 'High' END AS cost_tier
FROM stg_telemetry
WHERE year(reading_timestamp) = 2024
GROUP BY aircraft_id
