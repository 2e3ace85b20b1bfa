-- Daily health rebuilt in full after the merge, with the dates that the merge affected.
WITH merged AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                THEN TRY_CAST(timestamp AS TIMESTAMP) END::DATE AS date,
           CAST(CASE WHEN json_valid(properties) THEN properties END ->> '$.alert_severity_score' AS INTEGER)
               AS alert_severity_score
    FROM current_telemetry
), affected AS (
    SELECT unnest([merged.date, CAST(old.reading_timestamp AS DATE)]) AS day
    FROM merged LEFT JOIN stg_telemetry old USING (reading_id)
    WHERE source_line_id IS NOT NULL
)
SELECT date,
       count(DISTINCT component_id) FILTER (status = 'NORMAL')
           / nullif(count(DISTINCT component_id), 0) AS health_ratio,
       count(DISTINCT aircraft_id) FILTER (status IN ('WARNING', 'CRITICAL')) AS aircraft_with_alerts,
       avg(alert_severity_score) AS fleet_avg_severity,
       count(DISTINCT component_id) AS total_components_monitored,
       EXISTS (SELECT 1 FROM affected WHERE day = date) AS refreshed
FROM merged
WHERE date IS NOT NULL
GROUP BY date
