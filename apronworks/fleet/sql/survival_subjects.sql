-- Each component's days until its first alert or, if censored, its last reading.
WITH last_seen AS (
    SELECT component_id, CAST(max(reading_timestamp) AS DATE) AS day FROM stg_telemetry GROUP BY ALL
)
SELECT component_type, censored, CAST(coalesce(days_to_failure, day - install_date) AS INTEGER) AS days
FROM component_survival JOIN last_seen USING (component_id)
WHERE component_type IS NOT NULL AND days >= 0
