-- Daily CRITICAL readings of each operator and component type that has at least two dates.
SELECT operator, component_type, CAST(reading_timestamp AS DATE) AS ds,
       count(*) FILTER (status = 'CRITICAL') AS y
FROM stg_telemetry
WHERE operator IS NOT NULL AND component_type IS NOT NULL AND reading_timestamp IS NOT NULL
GROUP BY operator, component_type, ds
QUALIFY count(*) OVER (PARTITION BY operator, component_type) > 1
