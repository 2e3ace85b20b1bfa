-- Summary statistics of the sensors, the severity and the flight hours.
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q1, median(value) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM (
    SELECT sensor AS column_name, value FROM sensor_values
    UNION ALL SELECT 'alert_severity_score', alert_severity_score FROM stg_telemetry
    UNION ALL SELECT 'flight_hours_at_reading', flight_hours_at_reading FROM stg_telemetry
    UNION ALL SELECT unnest(['alert_severity_score', 'flight_hours_at_reading']), NULL
)
GROUP BY ALL
