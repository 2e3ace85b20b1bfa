-- The export loses and changes nothing.
SELECT * FROM raw_telemetry
