-- Typed readings with copies counted once.
SELECT DISTINCT * FROM stg_telemetry
