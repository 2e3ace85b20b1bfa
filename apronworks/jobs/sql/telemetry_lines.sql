-- Each inbox line's verdict and fields.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS doc
    FROM telemetry_inbox
)
SELECT line_id, file_name,
       CASE WHEN regexp_full_match(coalesce(line, ''), '[ \t\r\n]*') THEN 'blank'
            WHEN doc IS NULL THEN 'malformed'
            WHEN (doc ->> '$.reading_id') IS NULL THEN 'no_id'
            ELSE 'ok' END AS verdict,
       doc ->> '$.reading_id' AS reading_id,
       doc ->> '$.component_id' AS component_id,
       doc ->> '$.aircraft_id' AS aircraft_id,
       doc ->> '$.timestamp' AS timestamp,
       doc ->> '$.component_type' AS component_type,
       doc ->> '$.status' AS status,
       CAST(doc ->> '$.flight_hours_at_reading' AS INTEGER) AS flight_hours_at_reading,
       doc ->> '$.properties' AS properties
FROM parsed
