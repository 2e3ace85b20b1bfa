-- CRITICAL readings on each date with any reading.
SELECT CAST(reading_timestamp AS DATE) AS ds, count(*) FILTER (status = 'CRITICAL') AS y
FROM stg_telemetry
WHERE reading_timestamp IS NOT NULL
GROUP BY ALL
