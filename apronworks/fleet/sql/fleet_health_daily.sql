-- The fleet's health per date; undated readings form one more row.
SELECT CAST(reading_timestamp AS DATE) AS date,
       count(DISTINCT component_id) FILTER (status = 'NORMAL')
           / nullif(count(DISTINCT component_id), 0) AS health_ratio,
       count(DISTINCT aircraft_id) FILTER (status IN ('WARNING', 'CRITICAL')) AS aircraft_with_alerts,
       avg(alert_severity_score) AS fleet_avg_severity,
       count(DISTINCT component_id) AS total_components_monitored
FROM stg_telemetry
GROUP BY ALL
