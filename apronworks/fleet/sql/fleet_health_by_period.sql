-- The exact counts per day, month and year that the sketches estimate.
SELECT grain, CAST(date_trunc(grain, reading_timestamp) AS DATE) AS period_start,
       count(*) AS readings,
       count(DISTINCT component_id) AS components_monitored,
       count(DISTINCT component_id) FILTER (status = 'NORMAL') AS healthy_components,
       count(DISTINCT aircraft_id) FILTER (status IN ('WARNING', 'CRITICAL')) AS aircraft_with_alerts,
       healthy_components / nullif(components_monitored, 0) AS health_ratio
FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM stg_telemetry)
WHERE reading_timestamp IS NOT NULL
GROUP BY grain, period_start
