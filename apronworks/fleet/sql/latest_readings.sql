-- The newest trend row of each component.
SELECT component_id, reading_id, reading_timestamp, status, alert_severity_score,
       pressure_7d_avg, temp_7d_avg, severity_14d_std
FROM sensor_trends
WHERE recency_rank = 1 AND component_id IS NOT NULL
