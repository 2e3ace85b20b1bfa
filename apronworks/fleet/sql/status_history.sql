-- When and how often each component was seen in each status.
SELECT component_id, component_type, status,
       CAST(min(reading_timestamp) AS DATE) AS first_seen_date,
       count(*) AS days_in_status
FROM stg_telemetry
GROUP BY ALL
